"""Diagnostics for the end-of-day table: daily coverage, overlapping versions and parallel subscriptions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwise.functions.columns import exprs
from termwise.functions.money import subtract_money
from termwise.models.end_of_day import (
    version_sort_key,
    build_state_spans,
    build_term_spans,
)
from termwise.operators.spans import (
    count_distinct_per_day,
    rank_per_day,
    to_day_bitmaps,
    explode_days,
    sum_per_day,
)


def build_date_spine(versions: DataFrame, as_of: date) -> DataFrame:
    """Return one row per `date` from the earliest term start through `as_of`."""
    date_range = versions.selectExpr(
        "min(current_term_start_date) AS first_date", f"DATE '{as_of}' AS last_date"
    )
    return explode_days(date_range.where("first_date <= last_date")).select("date")


def compute_daily_coverage(versions: DataFrame, as_of: date) -> DataFrame:
    """Count the versions, subscriptions and customers whose terms cover each calendar day."""
    terms = build_term_spans(versions, as_of)
    # Pre-aggregate versions with the same term so that only distinct terms are exploded to days.
    ends_on_last_date = F.expr("current_term_end_date = last_date AS ends")
    distinct_terms = terms.groupBy("first_date", "last_date", ends_on_last_date).count()
    version_counts = (
        explode_days(distinct_terms)
        .groupBy("date")
        .agg(
            *exprs(
                "sum(count) AS versions",
                "sum(count) FILTER (WHERE date = first_date) AS starting",
                "sum(count) FILTER (WHERE date = last_date AND ends) AS ending",
            )
        )
    )
    return (
        build_date_spine(versions, as_of)
        .join(version_counts, "date", "left")
        .join(
            count_distinct_per_day(terms, "subscription_id", {"subscriptions": "days"}),
            "date",
            "left",
        )
        .join(
            count_distinct_per_day(terms, "customer_id", {"customers": "days"}),
            "date",
            "left",
        )
        .select("date", "versions", "subscriptions", "customers", "starting", "ending")
        .fillna(0)
    )


def rank_overlapping_versions(
    versions: DataFrame, as_of: date, hot_key_condition: str | None = None
) -> DataFrame:
    """Rank the versions of each customer-day that has more than one, with the selected version at rank 1.

    A reseller can have a very large number of versions on one day, so customers matching
    `hot_key_condition` are ranked in slices to limit skew.
    """
    terms = build_term_spans(versions, as_of).select(
        "customer_id", "first_date", "last_date", version_sort_key().alias("version")
    )
    ranked = rank_per_day(terms, "customer_id", "version", hot=hot_key_condition)
    return ranked.where("rivals > 1").selectExpr(
        "customer_id",
        "date",
        "rank AS pick_rank",
        "rivals AS candidates",
        "-version.strength AS status_priority",
        "version.subscription_id",
        "version.plan_id",
        "version.status",
        "version.mrr",
        "version.current_term_start_date",
        "version.current_term_end_date",
        "version.updated_at",
    )


def find_parallel_subscriptions(versions: DataFrame, as_of: date) -> DataFrame:
    """Find customer-days with multiple paying subscriptions, and the MRR that the end-of-day state omits."""
    customer_versions = versions.where("customer_id IS NOT NULL")
    paying_spans = build_state_spans(
        customer_versions, as_of, per=("customer_id", "subscription_id")
    ).where("is_active")
    customer_totals = sum_per_day(
        paying_spans,
        ["customer_id"],
        {"active_subscriptions": "1L", "total_mrr": "coalesce(mrr, 0)"},
    )
    reported_states = to_day_bitmaps(
        build_state_spans(customer_versions, as_of)
    ).selectExpr(
        "customer_id",
        "block",
        "first_date AS reported_from",
        "last_date AS reported_to",
        "subscription_id AS reported_subscription_id",
        "coalesce(mrr, 0) AS reported_mrr",
    )
    # Each side has at most one row per customer-day, so the join is bounded at 56 x 56 rows per customer and block.
    overlaps = (
        to_day_bitmaps(customer_totals.where("active_subscriptions > 1"))
        .join(reported_states, ["customer_id", "block"])
        .withColumn("first_date", F.greatest("first_date", "reported_from"))
        .withColumn("last_date", F.least("last_date", "reported_to"))
        .where("first_date <= last_date")
        .withColumn("hidden_mrr", subtract_money("total_mrr", "reported_mrr"))
    )
    return explode_days(overlaps).select(
        "customer_id",
        "date",
        "active_subscriptions",
        "total_mrr",
        "reported_subscription_id",
        "reported_mrr",
        "hidden_mrr",
    )
