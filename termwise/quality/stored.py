"""The checks of the tables that jobs store outside a build: history, scores, predictions and monthly reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwise.models import snapshot
from termwise.operators.rows import union_by_name
from termwise.quality.checks import (
    Check,
    accepted_values,
    in_range,
    invariant,
    not_null,
    run_checks,
    unique,
    unique_combination,
)
from termwise.quality.declared import STATUS_CHECK
from termwise.sources.warehouse import Warehouse

_HISTORY_TABLE = "subscription_snapshot_history"
_BRIDGE_TERMS = (
    "opening",
    "new",
    "reactivation",
    "expansion",
    "contraction",
    "churned",
)
# The narrower type leaves room for the carries, so that the sum is not rounded.
_BRIDGE_SUM = " + ".join(f"CAST({term}_mrr AS decimal(33,9))" for term in _BRIDGE_TERMS)


def _primary_key_checks(key: str, *others: Check) -> tuple[Check, ...]:
    return not_null(key), unique(key), *others


def _prediction_checks(key: str, probability: str) -> tuple[Check, ...]:
    return _primary_key_checks(key, not_null(probability), in_range(probability, 0, 1))


CHECKS = {
    _HISTORY_TABLE: (
        not_null("subscription_id"),
        not_null("valid_from"),
        unique_combination("subscription_id", "version_no"),
        STATUS_CHECK,
        invariant("valid_to", "valid_to >= valid_from", "ordered"),
        invariant("valid_from", "valid_from >= previous_valid_to", "no_overlap"),
    ),
    "trial_abuse_score": _primary_key_checks(
        "signup_id",
        accepted_values("action", ["allow", "limit", "review", "delay_features"]),
        in_range("risk_score", 0, 4),
    ),
    "trial_abuse_model": _prediction_checks("signup_id", "abuse_probability"),
    "churn_risk_model": _prediction_checks("customer_id", "churn_probability"),
    "lead_quality_model": _prediction_checks("customer_id", "conversion_probability"),
    "expansion_potential_model": _prediction_checks(
        "customer_id", "expansion_probability"
    ),
    "mrr_bridge_monthly": _primary_key_checks(
        "month", invariant("closing_mrr", f"closing_mrr = {_BRIDGE_SUM}", "balanced")
    ),
    "executive_monthly_summary": _primary_key_checks("month", in_range("days", 1, 31)),
}


def check_stored_tables(warehouse: Warehouse) -> DataFrame:
    """One row per stored table and check, passed or failed. An absent table is an error."""
    return union_by_name(
        run_checks(_read_for_checks(warehouse, name), checks).selectExpr(
            f"'{name}' AS model_name",
            "check_name",
            "column_name",
            "row_count AS rows_checked",
            "failures",
            "status",
        )
        for name, checks in CHECKS.items()
    )


def _read_for_checks(warehouse: Warehouse, name: str) -> DataFrame:
    if name != _HISTORY_TABLE:
        return warehouse.table(name).read()
    # A subscription gains at most one version per run, which bounds the window.
    previous = F.expr(
        "lag(valid_to) OVER (PARTITION BY subscription_id ORDER BY version_no)"
    )
    history = warehouse.table(snapshot.NAME).read()
    return history.withColumns(
        {"status": F.lower("status"), "previous_valid_to": previous}
    )
