"""Marketing marts: campaign spend, acquisition cost, revenue and reach."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwise.functions.columns import exprs
from termwise.functions.dates import local_date, month_start
from termwise.operators.periods import fill_missing_periods, period_diff_sql
from termwise.operators.rows import union_by_name

# 2^14 registers give a standard error of about 0.8% in at most 16 KB per sketch.
SKETCH_PRECISION = 14
# Limits the rank error of approximate percentiles to 1/10,000 of the group size.
PERCENTILE_ACCURACY = 10_000


def compute_campaign_returns(
    spend: DataFrame, entry_touches: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Compute spend, CAC and return on spend per campaign, using first-touch attribution for all purchases."""
    costs = spend.selectExpr(
        "lower(campaign) AS campaign", "cost", "clicks", "impressions"
    )
    purchase_totals = purchases.groupBy("customer_id").agg(
        *exprs("count(*) AS purchases", "sum(amount) AS revenue")
    )
    customers = entry_touches.join(purchase_totals, "customer_id", "left").selectExpr(
        "first.utm_campaign AS campaign",
        "customer_id",
        "trial.event_timestamp AS trial_ts",
        "purchases",
        "revenue",
    )
    return (
        union_by_name([costs, customers])
        .where("campaign != ''")
        .groupBy("campaign")
        .agg(
            *exprs(
                "coalesce(sum(cost), 0) AS spend",
                "coalesce(sum(clicks), 0) AS clicks",
                "coalesce(sum(impressions), 0) AS impressions",
                "count(customer_id) AS new_customers",
                "count(trial_ts) AS trials",
                "count(purchases) AS buyers",
                "coalesce(sum(revenue), 0) AS revenue",
            )
        )
        .selectExpr(
            "*",
            "try_divide(double(spend), new_customers) AS cac",
            "try_divide(double(spend), buyers) AS cost_per_buyer",
            "try_divide(double(revenue), double(spend)) AS return_on_spend",
        )
    )


def compute_source_shares(
    user_attribution: DataFrame, timezone: str = "UTC"
) -> DataFrame:
    """Compute the monthly share of each source and medium among first, trial and purchase touches."""
    counts = (
        user_attribution.where("customer_id IS NOT NULL")
        .withColumn("purchase_date", local_date("purchase_ts", timezone))
        .selectExpr(
            """stack(3, 'first', first_touch_date, first_touch_source, first_touch_medium, first_touch_is_paid,
                        'trial', trial_start_date, trial_source, trial_medium, trial_is_paid,
                        'purchase', purchase_date, purchase_source, purchase_medium, purchase_is_paid)
               AS (stage, date, source, medium, is_paid)"""
        )
        .where("date IS NOT NULL")
        .groupBy("stage", month_start("date").alias("month"), "source", "medium")
        .agg(*exprs("count(*) AS customers", "count_if(is_paid) AS paid_customers"))
    )
    return counts.selectExpr(
        "*", "customers / sum(customers) OVER (PARTITION BY stage, month) AS share"
    )


def compute_cac_payback(
    customers: DataFrame, channel_spend: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Compute CAC per activated customer and the payback period in months of MRR, by channel and signup month."""
    costs = channel_spend.distinct().selectExpr(
        "spend_date AS date", "lower(channel) AS channel", "spend_usd"
    )
    activations = (
        ledger.where("event_type = 'activation'")
        .groupBy("customer_id")
        .agg(
            F.expr(
                "min(struct(event_timestamp, event_id, mrr_after_event_usd AS mrr)) AS activation"
            )
        )
    )
    signups = customers.join(activations, "customer_id", "left").selectExpr(
        "signup_date AS date", "channel", "customer_id", "activation"
    )
    return (
        union_by_name([costs, signups])
        .where("date IS NOT NULL")
        .groupBy(
            month_start("date").alias("month"),
            F.expr("coalesce(channel, 'unknown') AS channel"),
        )
        .agg(
            *exprs(
                "coalesce(sum(spend_usd), 0) AS spend_usd",
                "count(customer_id) AS signups",
                "count(activation) AS activated",
                "coalesce(sum(activation.mrr), 0) AS first_mrr",
            )
        )
        .withColumn("cac", F.try_divide("spend_usd", "activated"))
        .withColumn("payback_months", F.try_divide("spend_usd", "first_mrr"))
    )


def compute_realised_ltv(
    acquisitions: DataFrame, purchases: DataFrame, as_of: date
) -> DataFrame:
    """Compute cumulative monthly revenue for each first-touch month cohort and channel group.

    Purchases that precede a customer's first tracked touch are counted in the cohort month.
    """
    cohort_members = acquisitions.where(
        f"customer_id IS NOT NULL AND first_touch_date <= DATE '{as_of}'"
    ).select(
        "customer_id",
        month_start("first_touch_date").alias("cohort_month"),
        F.expr("first_touch_channel_group AS channel_group"),
    )
    monthly_revenue = (
        purchases.where(f"transaction_date <= DATE '{as_of}'")
        .groupBy("customer_id", month_start("transaction_date").alias("paid_in"))
        .agg(F.expr("sum(amount) AS amount"))
        .selectExpr(
            "*", "paid_in = min(paid_in) OVER (PARTITION BY customer_id) AS is_first"
        )
    )
    # Count each customer once, in the cohort month, and each payment in its own month (or the cohort month if later).
    cohort_events = cohort_members.join(
        monthly_revenue, "customer_id", "left"
    ).selectExpr(
        "cohort_month",
        "channel_group",
        """stack(2, cohort_month, is_first IS NOT FALSE, false, NULL,
                    greatest(cohort_month, paid_in), false, is_first, amount) AS (month, joins, buys, amount)""",
    )
    cohort_keys = ["cohort_month", "channel_group"]
    monthly_increments = cohort_events.groupBy(*cohort_keys, "month").agg(
        *exprs(
            "count_if(joins) AS customers",
            "count_if(buys) AS buyers",
            "coalesce(sum(amount), 0) AS revenue",
        )
    )
    cumulative_window = "OVER (PARTITION BY cohort_month, channel_group ORDER BY month)"
    return (
        fill_missing_periods(monthly_increments, "month", as_of, cohort_keys)
        .selectExpr(
            *cohort_keys,
            f"{period_diff_sql('month', 'cohort_month', 'month')} AS months_since",
            *(
                f"sum({name}) {cumulative_window} AS {name}"
                for name in ("customers", "buyers", "revenue")
            ),
        )
        .selectExpr("*", "double(revenue) / customers AS revenue_per_customer")
    )


def build_reach_sketches(events: DataFrame) -> DataFrame:
    """Build an event count and a HyperLogLog `sketch` of user IDs per campaign and month."""
    # Hash the IDs first because the sketch would ignore the empty string, which is a valid ID.
    return (
        events.where("user_id IS NOT NULL AND utm_campaign IS NOT NULL")
        .groupBy("utm_campaign", month_start("event_date").alias("month"))
        .agg(
            *exprs(
                "count(*) AS events",
                f"hll_sketch_agg(xxhash64(user_id), {SKETCH_PRECISION}) AS sketch",
            )
        )
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users by campaign, by month, by both and in total by merging the sketches."""
    return (
        sketches.cube("utm_campaign", "month")
        .agg(
            *exprs(
                "elt(int(grouping_id()) + 1, 'campaign_month', 'campaign', 'month', 'total') AS level",
                "sum(events) AS events",
                "hll_sketch_estimate(hll_union_agg(sketch)) AS users",
            )
        )
        .select("level", "utm_campaign", "month", "events", "users")
    )


def estimate_time_to_purchase(
    entry_touches: DataFrame, first_purchases: DataFrame
) -> DataFrame:
    """Estimate percentiles of the seconds from first touch to first purchase, per first-touch source."""
    delay_seconds_sql = (
        "(unix_micros(purchase_ts) - unix_micros(first.event_timestamp)) DIV 1000000"
    )
    return (
        entry_touches.join(first_purchases, "customer_id")
        .where("purchase_ts >= first.event_timestamp")
        .groupBy(F.expr("first.utm_source AS first_touch_source"))
        .agg(
            F.count("*").alias("buyers"),
            F.percentile_approx(
                F.expr(delay_seconds_sql), [0.5, 0.9, 0.99], PERCENTILE_ACCURACY
            ).alias("p"),
        )
        .selectExpr(
            "first_touch_source",
            "buyers",
            "p[0] AS p50_seconds",
            "p[1] AS p90_seconds",
            "p[2] AS p99_seconds",
        )
    )
