"""Reconciliation checks between KPI report versions, consecutive exports, and the ledger and billing."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwise.functions.columns import exprs, literal
from termwise.functions.money import MONEY, subtract_money
from termwise.models import snapshot
from termwise.operators.history import flag_version_changes
from termwise.operators.rows import union_by_name
from termwise.quality.anomalies import unpivot_metrics

RESTATED_KPIS = (
    "daily_active_subscriptions",
    "new_subscriptions",
    "churned_subscriptions",
    "net_mrr_change",
    "trial_starts",
    "trial_to_paid_conversions",
)
# The ledger stores whole dollars, so a difference from billing below one dollar is just rounding.
LEDGER_TOLERANCE = 1


def find_restatements(
    reported: DataFrame, current: DataFrame, metrics: Sequence[str] = RESTATED_KPIS
) -> DataFrame:
    """Return each date and metric that differs between two versions of the daily KPIs. A missing day counts as 0."""
    return (
        union_by_name(
            [
                unpivot_metrics(reported, metrics, "reported"),
                unpivot_metrics(current, metrics, "restated"),
            ]
        )
        .groupBy("date", "metric")
        .agg(
            *exprs(
                "coalesce(sum(reported), 0) AS reported",
                "coalesce(sum(restated), 0) AS restated",
            )
        )
        .withColumn("difference", subtract_money("restated", "reported"))
        .where("difference != 0")
    )


def find_missed_changes(exports: DataFrame) -> DataFrame:
    """Return changes between exports that a snapshot based on `updated_at` misses or misinterprets.

    The `finding` is 'came_back' if a subscription was absent from an export and so appeared deleted,
    'stamp_went_back' if an older version was exported again, and 'changed_silently' if the terms
    changed without a newer `updated_at`. It is 'stamp_ignored' if `updated_at` advanced but not past
    that of the open version, or if the open version's `updated_at` is null.
    """
    runs = exports.withColumnRenamed("exported_at", "run_at")
    states = snapshot.newest_versions(runs, "run_at")
    terms = "struct(customer_id, plan_id, lower(status), current_term_start, current_term_end, mrr)"
    run_window = "OVER (PARTITION BY subscription_id ORDER BY run_at)"
    return (
        flag_version_changes(
            states, runs.select("run_at").distinct(), "subscription_id", "updated_at"
        )
        .selectExpr(
            "subscription_id",
            "run_at AS exported_at",
            f"lag(run_at) {run_window} AS last_exported_at",
            "updated_at",
            f"lag(updated_at) {run_window} AS last_updated_at",
            f"""CASE WHEN arrives AND stay > 1 THEN 'came_back'
                     WHEN opens THEN NULL
                     WHEN updated_at < lag(updated_at) {run_window} THEN 'stamp_went_back'
                     WHEN updated_at IS NOT NULL AND NOT (updated_at <=> lag(updated_at) {run_window})
                     THEN 'stamp_ignored'
                     WHEN {terms} != lag({terms}) {run_window} THEN 'changed_silently' END AS finding""",
        )
        .where("finding IS NOT NULL")
    )


def find_ledger_mismatches(
    ledger: DataFrame, current_states: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return customers whose latest ledger balance before `cutoff` differs from their active MRR in billing."""
    balances = (
        ledger.where("customer_id IS NOT NULL AND mrr_after_event_usd IS NOT NULL")
        .where(f"event_timestamp < {literal(cutoff)}")
        .groupBy("customer_id")
        .agg(
            F.expr(
                "max(struct(event_timestamp, event_id, mrr_after_event_usd AS balance)).balance AS balance"
            )
        )
    )
    active_states = current_states.where("customer_id IS NOT NULL AND is_active")
    return (
        balances.join(active_states, "customer_id", "full")
        .selectExpr(
            "customer_id",
            "subscription_id",
            f"CAST(coalesce(balance, 0) AS {MONEY}) AS ledger_mrr",
            "coalesce(mrr, 0) AS billing_mrr",
        )
        .withColumn("difference", subtract_money("ledger_mrr", "billing_mrr"))
        .where(f"abs(difference) >= {LEDGER_TOLERANCE}")
        .selectExpr(
            "*",
            """CASE WHEN billing_mrr = 0 THEN 'ledger_only'
                    WHEN ledger_mrr = 0 THEN 'billing_only'
                    ELSE 'amounts_differ' END AS finding""",
        )
    )
