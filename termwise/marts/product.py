"""Product marts: the signup, trial and purchase funnel, activation cohorts and active users."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwise.functions.channels import channel_group
from termwise.functions.columns import exprs
from termwise.functions.dates import hour_start, month_start, week_start
from termwise.models.attribution import FIRST_TOUCH_IS_PAID
from termwise.models.lifecycle import CUSTOMER_WINDOW
from termwise.operators.joins import join_dimension
from termwise.operators.periods import fill_missing_periods, period_diff_sql
from termwise.operators.spans import count_distinct_per_day, collapse_days

# Trailing window length in days for each active-user metric, including the reported date.
USAGE_WINDOWS = {"daily_users": 1, "weekly_users": 7, "monthly_users": 30}


def summarize_trial_cohorts(changes: DataFrame) -> DataFrame:
    """Summarize trial outcomes by start week, regardless of when each trial ended."""
    trial_end_condition = (
        "prev_status = 'trialing' AND status IS DISTINCT FROM prev_status"
    )
    return (
        changes.where(
            f"customer_id IS NOT NULL AND (trial_start_flag = 1 OR {trial_end_condition})"
        )
        .selectExpr(
            "*", f"lead(struct(first_date, status)) OVER ({CUSTOMER_WINDOW}) AS outcome"
        )
        .where("trial_start_flag = 1")
        .selectExpr(
            "*",
            "IF(outcome.status = 'active', outcome.first_date, NULL) AS converted_on",
        )
        .selectExpr("*", "datediff(converted_on, first_date) AS days_to_convert")
        .groupBy(week_start("first_date").alias("trial_week"))
        .agg(
            *exprs(
                "count(*) AS trials",
                "count(days_to_convert) AS converted",
                "count(outcome) - count(days_to_convert) AS lost",
                "count_if(outcome IS NULL) AS still_open",
                "count(days_to_convert) / count(*) AS conversion_rate",
                "avg(days_to_convert) AS mean_days_to_convert",
            )
        )
    )


def compute_conversion_funnel(touches: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute the ordered signup, trial and purchase funnel by signup month and channel group.

    A step follows another if and only if its last occurrence is not earlier, so aggregates are enough
    and each user's events need not be scanned in order.
    """
    users = (
        touches.where("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            *exprs(
                "min(event_timestamp) FILTER (WHERE event_name = 'signup') AS signup_ts",
                "min(event_date) FILTER (WHERE event_name = 'signup') AS signup_date",
                "max(event_timestamp) FILTER (WHERE event_name = 'start_trial') AS last_trial_ts",
                f"{FIRST_TOUCH_IS_PAID} AS first_is_paid",
            )
        )
        .where("signup_ts IS NOT NULL")
        .selectExpr("*", "(last_trial_ts >= signup_ts) IS TRUE AS tried")
    )
    last_purchases = purchases.groupBy("customer_id").agg(
        F.expr("max(transaction_timestamp) AS last_purchase_ts")
    )
    trial_events = touches.where("event_name = 'start_trial'").select(
        "customer_id", "event_timestamp"
    )
    converted_trials = (
        join_dimension(trial_events, last_purchases, ["customer_id"])
        .where("event_timestamp <= last_purchase_ts")
        .groupBy("customer_id")
        .agg(F.expr("max(event_timestamp) AS last_converted_trial_ts"))
    )
    return (
        users.join(last_purchases, "customer_id", "left")
        .join(converted_trials, "customer_id", "left")
        .groupBy(
            month_start("signup_date").alias("signup_month"),
            channel_group("first_is_paid").alias("first_touch_channel_group"),
        )
        .agg(
            *exprs(
                "count(*) AS signups",
                "count_if(tried) AS trials",
                "count_if(last_converted_trial_ts >= signup_ts) AS buyers",
                "count_if(NOT tried AND last_purchase_ts >= signup_ts) AS direct_buyers",
            )
        )
        .selectExpr(
            "*",
            "trials / signups AS trial_rate",
            "try_divide(buyers, trials) AS purchase_rate",
        )
    )


def compute_activation_cohorts(touches: DataFrame, as_of: date) -> DataFrame:
    """Count weekly active users and cumulative activations (first trial starts) for each signup week cohort."""
    user_weeks = (
        touches.where(f"customer_id IS NOT NULL AND event_date <= DATE '{as_of}'")
        .groupBy("customer_id", week_start("event_date").alias("week"))
        .agg(
            *exprs(
                "bool_or(event_name = 'signup') AS signed_up",
                "bool_or(event_name = 'start_trial') AS tried",
            )
        )
        .selectExpr(
            "week",
            "min(IF(signed_up, week, NULL)) OVER (PARTITION BY customer_id) AS cohort_week",
            "min(IF(tried, week, NULL)) OVER (PARTITION BY customer_id) AS trial_week",
        )
    )
    weekly_counts = (
        user_weeks.where("week >= cohort_week")
        .groupBy("cohort_week", "week")
        .agg(
            *exprs(
                "count(*) AS active_users",
                "count_if(week = trial_week OR (week = cohort_week AND trial_week < week)) AS newly_activated",
            )
        )
    )
    cohort_window = "OVER (PARTITION BY cohort_week ORDER BY week)"
    return (
        fill_missing_periods(weekly_counts, "week", as_of, ["cohort_week"])
        .selectExpr(
            "cohort_week",
            f"{period_diff_sql('week', 'cohort_week', 'week')} AS weeks_since",
            f"first(active_users) {cohort_window} AS cohort_users",
            "active_users",
            f"sum(newly_activated) {cohort_window} AS activated_users",
        )
        .selectExpr(
            "*",
            "active_users / cohort_users AS active_rate",
            "activated_users / cohort_users AS activation_rate",
        )
    )


def compute_stickiness(touches: DataFrame, as_of: date) -> DataFrame:
    """Compute exact daily, weekly and monthly active users, and the DAU/MAU stickiness ratio."""
    visits = touches.where(f"customer_id IS NOT NULL AND event_date <= DATE '{as_of}'")
    activity_spans = collapse_days(
        visits.selectExpr("customer_id", "event_date AS date"), "customer_id"
    )
    window_lengths = ", ".join(map(str, USAGE_WINDOWS.values()))
    # Extend each span, since a user stays active until the span's last day leaves the trailing window.
    extended_spans = activity_spans.selectExpr(
        "*", f"explode(array({window_lengths})) AS length"
    ).withColumn(
        "last_date", F.expr(f"least(date_add(last_date, length - 1), DATE '{as_of}')")
    )
    count_exprs = {
        name: f"IF(length = {length}, days, 0)"
        for name, length in USAGE_WINDOWS.items()
    }
    return count_distinct_per_day(
        extended_spans, "customer_id", count_exprs
    ).selectExpr("*", "daily_users / monthly_users AS stickiness")


def compute_hourly_funnel(touches: DataFrame) -> DataFrame:
    """Count events, funnel steps and distinct users per UTC hour and channel group."""
    hour = hour_start("event_timestamp").alias("hour_start")
    return touches.groupBy(hour, channel_group("is_paid").alias("channel_group")).agg(
        *exprs(
            "count(*) AS events",
            "count_if(event_name = 'signup') AS signups",
            "count_if(event_name = 'start_trial') AS trial_starts",
            "count_if(event_name = 'purchase') AS purchases",
            "count(DISTINCT customer_id) AS users",
        )
    )
