"""Point-in-time features and outcome labels for paying customers at each month end."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwise.functions.columns import exprs, literal, one_of
from termwise.functions.dates import local_date, utc_date_sql
from termwise.functions.status import PAYING_STATUSES
from termwise.models.derived import Models
from termwise.models.end_of_day import version_sort_key
from termwise.operators.periods import period_diff_sql
from termwise.operators.rows import union_by_name
from termwise.predictions.scorecard import log2_bucket, build_feature_column

# SQL for each outcome label, based on the `mrr` on the observation date and the customer's `later` state.
OUTCOMES = {
    "churned": f"({one_of('later.status', PAYING_STATUSES)}) IS NOT TRUE",
    "expanded": f"({one_of('later.status', PAYING_STATUSES)} AND later.mrr > mrr) IS TRUE",
}

_ACTIVITY_MONTHS = 3
_FEATURES = {
    "plan": "state.plan_id",
    "status": "state.status",
    "newest_status": "newest.status",
    "mrr": log2_bucket("state.mrr"),
    "below_peak_mrr": "state.mrr < peak_mrr",
    "above_lowest_mrr": "state.mrr > lowest_mrr",
    "months_left": "least(floor(months_between(state.current_term_end_date, observed_on)), 3)",
    "months_paying": log2_bucket("months_between(observed_on, paying_since)"),
    "had_trial": "had_trial",
    "had_cancelled": "had_cancelled",
    "has_several": "has_several",
    "visit_days_this_month": log2_bucket("coalesce(visit_days_this_month, 0)"),
    "visit_days_before": log2_bucket("coalesce(visit_days_before, 0)"),
    "weeks_since_visit": log2_bucket("datediff(observed_on, last_visit) / 7"),
    "payment_days": log2_bucket("coalesce(payment_days, 0)"),
    "payment_trouble_days": log2_bucket("coalesce(trouble_days, 0)"),
}


def build_observations(
    models: Models, horizon_months: int, training_months: int | None = None
) -> DataFrame:
    """Return the features (`traits`) and `mrr` of each paying customer on the as-of date and at earlier month ends.

    Features use only the rows loaded by `observed_on`. The historical observations cover every month end
    whose prediction horizon has elapsed, or the last `training_months` of them. They are labelled with the
    `OUTCOMES` columns, which are null on the as-of date.
    """
    settings = models.settings
    if training_months is None:
        history_months_sql = period_diff_sql(
            "month", utc_date_sql("min(updated_at)"), literal(settings.as_of)
        )
        (history_months,) = (
            models.feeds["raw_subscriptions"].selectExpr(history_months_sql).first()
        )
        training_months = (history_months or 0) - horizon_months + 1
    label_dates = {settings.as_of: None} | {
        settings.months_back(months_ago + horizon_months)
        .as_of: settings.months_back(months_ago)
        .as_of
        for months_ago in range(training_months)
    }
    return (
        _build_billing_features(models.subscriptions_with_repeats, label_dates)
        .where(one_of("state.status", PAYING_STATUSES))
        .join(
            _build_activity_features(models, list(label_dates)),
            ["customer_id", "observed_on"],
            "left",
        )
        .withColumn("mrr", F.col("state.mrr"))
        .select(
            "customer_id",
            "observed_on",
            "mrr",
            build_feature_column(_FEATURES),
            *exprs(
                *(
                    f"IF(judged_on IS NULL, NULL, {label_sql}) AS {name}"
                    for name, label_sql in OUTCOMES.items()
                )
            ),
        )
    )


def with_outcome(
    scored_df: DataFrame, later_states: DataFrame, label_col: str
) -> DataFrame:
    """Add one of the `OUTCOMES` labels, derived from each customer's earlier `mrr` and their state on a later date."""
    later_df = later_states.selectExpr("customer_id", "struct(status, mrr) AS later")
    return scored_df.join(later_df, "customer_id", "left").selectExpr(
        *scored_df.columns, f"{OUTCOMES[label_col]} AS {label_col}"
    )


def _build_billing_features(
    versions: DataFrame, label_dates: dict[date, date | None]
) -> DataFrame:
    """Aggregate billing history per customer and observation date.

    `label_dates` maps each observation date to its label date. The result includes the subscription
    version in effect on each of the two dates.
    """

    def in_term_sql(date_col: str) -> str:
        return f"{date_col} BETWEEN current_term_start_date AND coalesce(current_term_end_date, {date_col})"

    date_pairs_sql = ", ".join(
        f"{literal(observation_date)}, date({literal(label_date)})"
        for observation_date, label_date in label_dates.items()
    )
    paying_filter = f"was_known AND {one_of('status', PAYING_STATUSES)}"
    return (
        versions.where("customer_id IS NOT NULL")
        .withColumns(
            {"version": version_sort_key(), "loaded_on": local_date("updated_at")}
        )
        .selectExpr(
            "*",
            f"stack({len(label_dates)}, {date_pairs_sql}) AS (observed_on, judged_on)",
        )
        .selectExpr(
            "*",
            "loaded_on <= observed_on AS was_known",
            f"{in_term_sql('judged_on')} AS holds_later",
        )
        .where("was_known OR holds_later")
        .selectExpr("*", f"was_known AND {in_term_sql('observed_on')} AS holds")
        .groupBy("customer_id", "observed_on", "judged_on")
        .agg(
            *exprs(
                "max(version) FILTER (WHERE holds) AS state",
                "max(version) FILTER (WHERE holds_later) AS later",
                "max(struct(updated_at, status)) FILTER (WHERE was_known) AS newest",
                f"min(current_term_start_date) FILTER (WHERE {paying_filter}) AS paying_since",
                f"max(mrr) FILTER (WHERE {paying_filter}) AS peak_mrr",
                f"min(mrr) FILTER (WHERE {paying_filter}) AS lowest_mrr",
                "bool_or(was_known AND status <=> 'trialing') AS had_trial",
                "bool_or(was_known AND status <=> 'cancelled') AS had_cancelled",
                "min(subscription_id) FILTER (WHERE holds) != max(subscription_id) FILTER (WHERE holds) AS has_several",
            )
        )
    )


def _build_activity_features(
    models: Models, observation_dates: Sequence[date]
) -> DataFrame:
    """Count recent days with a visit, a payment or a payment problem, per customer and observation date."""
    timezone = models.settings.timezone
    visits = models.touches_with_repeats.selectExpr(
        "customer_id", "event_date AS date", "'visit' AS kind"
    )
    payments = models.feeds["raw_transactions"].select(
        "customer_id",
        local_date("transaction_date", timezone).alias("date"),
        F.expr("IF(lower(type) = 'purchase', 'payment', 'trouble') AS kind"),
    )
    # Encode the days of each month as a bitmask, so duplicate rows count once without a distinct.
    activity_types = ("visit", "payment", "trouble")
    day_count_exprs = (
        f"bit_count(bit_or(IF(kind = '{kind}', shiftleft(1L, day(date)), 0))) AS {kind}_days"
        for kind in activity_types
    )
    return (
        union_by_name([visits, payments])
        .where(
            f"customer_id IS NOT NULL AND date > add_months({literal(min(observation_dates))}, -{_ACTIVITY_MONTHS + 1})"
        )
        .groupBy("customer_id", F.expr("trunc(date, 'month') AS month"))
        .agg(
            *exprs(
                *day_count_exprs,
                "max(date) FILTER (WHERE kind = 'visit') AS last_visit",
            )
        )
        .selectExpr(
            "*",
            f"explode(array({', '.join(map(literal, observation_dates))})) AS observed_on",
        )
        .selectExpr("*", "months_between(trunc(observed_on, 'month'), month) AS age")
        .where(f"age >= 0 AND age < {_ACTIVITY_MONTHS}")
        .groupBy("customer_id", "observed_on")
        .agg(
            *exprs(
                "sum(visit_days) FILTER (WHERE age = 0) AS visit_days_this_month",
                "sum(visit_days) FILTER (WHERE age > 0) AS visit_days_before",
                "max(last_visit) AS last_visit",
                "sum(payment_days) AS payment_days",
                "sum(trouble_days) AS trouble_days",
            )
        )
    )
