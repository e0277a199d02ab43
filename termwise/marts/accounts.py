"""Account management reports: retention, renewals, churn risk and plan migrations."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termwise.functions.columns import exprs, one_of
from termwise.functions.dates import month_start, week_start
from termwise.functions.status import NOTICE_STATUSES, PAYING_STATUSES
from termwise.marts.finance import month_end_balances
from termwise.operators.joins import join_dimension
from termwise.operators.periods import fill_missing_periods, period_diff_sql
from termwise.operators.spans import count_distinct_per_day


def compute_cohort_retention(states: DataFrame, as_of: date) -> DataFrame:
    """Compute monthly customer and MRR retention by first paying month. Reactivated customers count as retained."""
    retained = (
        month_end_balances(states, as_of)
        .selectExpr("*", "min(month) OVER (PARTITION BY customer_id) AS cohort_month")
        .groupBy("cohort_month", "month")
        .agg(*exprs("count(*) AS retained_customers", "sum(balance) AS retained_mrr"))
    )
    cohort_window = "OVER (PARTITION BY cohort_month ORDER BY month)"
    return (
        fill_missing_periods(retained, "month", as_of, ["cohort_month"])
        .selectExpr(
            "cohort_month",
            f"{period_diff_sql('month', 'cohort_month', 'month')} AS months_since",
            f"first(retained_customers) {cohort_window} AS cohort_customers",
            f"first(retained_mrr) {cohort_window} AS cohort_mrr",
            "retained_customers",
            "retained_mrr",
        )
        .selectExpr(
            "*",
            "retained_customers / cohort_customers AS customer_retention",
            "double(retained_mrr) / double(cohort_mrr) AS net_revenue_retention",
        )
    )


def with_notice_flag(accounts: DataFrame, latest_versions: DataFrame) -> DataFrame:
    """Add `gave_notice`, which is true if the subscription's latest billing record has a notice status.

    This cannot be derived from the end-of-day state, where an active version takes precedence over a later cancellation.
    """
    notices = latest_versions.where(
        one_of("lower(status)", NOTICE_STATUSES)
    ).selectExpr("subscription_id", "true AS gave_notice")
    return join_dimension(accounts, notices, ["subscription_id"], "left").fillna(
        False, ["gave_notice"]
    )


def summarize_renewals(
    current_states: DataFrame, latest_versions: DataFrame
) -> DataFrame:
    """Aggregate paying customers and MRR by renewal week and plan, with subtotals for those who gave notice."""
    return (
        with_notice_flag(
            current_states.where("is_active AND customer_id IS NOT NULL"),
            latest_versions,
        )
        .groupBy(week_start("current_term_end_date").alias("renewal_week"), "plan_id")
        .agg(
            *exprs(
                "count(*) AS customers",
                "coalesce(sum(mrr), 0) AS renewing_mrr",
                "count_if(gave_notice) AS notice_customers",
                "coalesce(sum(mrr) FILTER (WHERE gave_notice), 0) AS notice_mrr",
            )
        )
    )


def at_risk(
    changes: DataFrame,
    latest_versions: DataFrame,
    touches: DataFrame,
    as_of: date,
    recent_days: int = 30,
) -> DataFrame:
    """Return paying customers who gave notice, downgraded recently or have no recent activity."""
    window_start = as_of - timedelta(days=recent_days - 1)
    paying_accounts = (
        changes.where(f"customer_id IS NOT NULL AND last_date >= DATE '{window_start}'")
        .selectExpr(
            "*",
            f"downgrade_flag = 1 AND first_date >= DATE '{window_start}' AS is_recent_downgrade",
        )
        .selectExpr(
            "*",
            "bool_or(is_recent_downgrade) OVER (PARTITION BY customer_id) AS downgraded",
        )
        .where(f"is_active AND last_date = DATE '{as_of}'")
        .select(
            "customer_id",
            "subscription_id",
            "mrr",
            "current_term_end_date",
            "downgraded",
        )
    )
    last_seen = (
        touches.where(f"event_date <= DATE '{as_of}'")
        .groupBy("customer_id")
        .agg(F.expr("max(event_date) AS last_event_date"))
    )
    return (
        with_notice_flag(
            paying_accounts.join(last_seen, "customer_id", "left"), latest_versions
        )
        .selectExpr(
            "customer_id",
            "subscription_id",
            "mrr",
            "current_term_end_date",
            "last_event_date",
            "gave_notice",
            "downgraded",
            f"(last_event_date >= DATE '{window_start}') IS NOT TRUE AS inactive",
        )
        .selectExpr(
            "*", "int(gave_notice) + int(downgraded) + int(inactive) AS risk_score"
        )
        .where("risk_score > 0")
    )


def summarize_plan_migrations(changes: DataFrame) -> DataFrame:
    """Aggregate paying customers' plan changes and their net MRR impact by month and plan pair."""
    return (
        changes.where(
            f"customer_id IS NOT NULL AND is_active AND {one_of('prev_status', PAYING_STATUSES)}"
        )
        .where("plan_id != prev_plan_id")
        .groupBy(
            month_start("first_date").alias("month"),
            *exprs("prev_plan_id AS from_plan", "plan_id AS to_plan"),
        )
        .agg(
            *exprs(
                "count(*) AS moves",
                "count(DISTINCT customer_id) AS customers",
                "sum(upgrade_flag) AS upgrades",
                "sum(downgrade_flag) AS downgrades",
                "sum(mrr_change) AS mrr_change",
            )
        )
    )


def compute_survival_curves(changes: DataFrame, acquisitions: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier survival curves from first payment to first churn, per acquisition channel.

    A customer who never churns is censored on their last paying day.
    """
    tenures = (
        changes.where("customer_id IS NOT NULL")
        .selectExpr(
            "*",
            "min(IF(is_active, first_date, NULL)) OVER (PARTITION BY customer_id) AS started",
        )
        .where("first_date >= started")
        .groupBy("customer_id", "started")
        .agg(
            *exprs(
                "min(first_date) FILTER (WHERE churn_flag = 1) AS churned_on",
                "max(last_date) FILTER (WHERE is_active) AS last_paid",
            )
        )
    )
    tenure_window = Window.partitionBy("channel_group").orderBy("tenure_days")
    return (
        tenures.join(acquisitions, "customer_id", "left")
        .groupBy(
            *exprs(
                "coalesce(first_touch_channel_group, 'untracked') AS channel_group",
                "datediff(coalesce(churned_on, last_paid), started) AS tenure_days",
            )
        )
        .agg(
            *exprs(
                "count(churned_on) AS churned",
                "count_if(churned_on IS NULL) AS censored",
            )
        )
        .selectExpr(
            "channel_group",
            "tenure_days",
            "sum(churned + censored) OVER (PARTITION BY channel_group ORDER BY tenure_days DESC) AS at_risk",
            "churned",
            "censored",
        )
        .withColumn(
            "survival", F.product(F.expr("1 - churned / at_risk")).over(tenure_window)
        )
    )


def summarize_winbacks(changes: DataFrame) -> DataFrame:
    """Aggregate paying customers' cancellations by month, with time to reactivation and regained MRR."""
    next_active_sql = """min(IF(is_active, struct(first_date, mrr), NULL))
        OVER (PARTITION BY customer_id ORDER BY first_date DESC)"""
    return (
        changes.where("customer_id IS NOT NULL")
        .selectExpr("*", f"{next_active_sql} AS comeback")
        .where(f"churn_flag = 1 AND {one_of('prev_status', PAYING_STATUSES)}")
        .selectExpr("*", "datediff(comeback.first_date, first_date) AS days_away")
        .groupBy(month_start("first_date").alias("month"))
        .agg(
            *exprs(
                "count(*) AS churns",
                "count_if(days_away <= 30) AS back_in_30d",
                "count_if(days_away <= 90) AS back_in_90d",
                "count(days_away) AS back_so_far",
                "coalesce(sum(prev_mrr), 0) AS lost_mrr",
                "coalesce(sum(comeback.mrr), 0) AS regained_mrr",
                "count(days_away) / count(*) AS winback_rate",
            )
        )
    )


def rolling_active_subscriptions(
    states: DataFrame, as_of: date, window_days: int = 30
) -> DataFrame:
    """Count distinct subscriptions active on each day and in the trailing `window_days`, including that day.

    Each active span is extended until its last day drops out of the window. Counting over spans
    costs no more than building a sketch per day would, so the count is exact.
    """
    extended_end_sql = f"least(date_add(last_date, {window_days - 1}), DATE '{as_of}')"
    spans = states.selectExpr(
        "subscription_id",
        "is_active",
        "first_date",
        f"stack(2, false, last_date, true, {extended_end_sql}) AS (lingering, last_date)",
    ).where("is_active OR NOT lingering")
    count_exprs = {
        "with_state": "IF(lingering, 0, days)",
        "active_today": "IF(is_active AND NOT lingering, days, 0)",
        f"active_{window_days}d": "IF(lingering, days, 0)",
    }
    return (
        count_distinct_per_day(spans, "subscription_id", count_exprs)
        .where("with_state > 0")
        .drop("with_state")
    )
