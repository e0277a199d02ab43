"""Staging for the raw feeds: case normalisation, reporting dates and deduplication.

Staging does not correct invalid data. Untrimmed strings, unknown statuses and negative amounts pass
through so that the data quality checks can report them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwise.functions.dates import local_date
from termwise.operators.rows import deduplicate_by_key

_VERSION_COLUMNS = (
    "subscription_id",
    "customer_id",
    "plan_id",
    "status",
    "current_term_start",
    "current_term_end",
    "mrr",
)


def subscriptions(
    raw: DataFrame, timezone: str = "UTC", *, keep_repeats: bool = False
) -> DataFrame:
    """Return one row per distinct subscription version, with its latest `updated_at`.

    `keep_repeats` skips deduplication, avoiding a shuffle for callers that select a single version anyway.
    """
    versions = raw.where("subscription_id IS NOT NULL").withColumn(
        "status", F.lower("status")
    )
    if not keep_repeats:
        versions = versions.groupBy(*_VERSION_COLUMNS).agg(
            F.expr("max(updated_at) AS updated_at")
        )
    return versions.withColumns(
        {
            "current_term_start_date": local_date("current_term_start", timezone),
            "current_term_end_date": local_date("current_term_end", timezone),
            "updated_date": local_date("updated_at", timezone),
        }
    )


def purchases(
    raw: DataFrame, timezone: str = "UTC", *, keep_repeats: bool = False
) -> DataFrame:
    """Return one purchase per transaction id. A refund with the same id does not remove the purchase.

    `keep_repeats` skips deduplication, for callers that apply `latest_statements` themselves.
    """
    records = _normalize_transactions(raw, timezone).where("type = 'purchase'")
    return records if keep_repeats else latest_statements(records)


def payments(raw: DataFrame, timezone: str = "UTC") -> DataFrame:
    """Return one record per transaction id and `type`, including refunds, chargebacks and failures.

    Purchases with a null id collapse to one row, as in `purchases`. For other records with a null id,
    only exact duplicates are removed.
    """
    null_id_key = "IF(transaction_id IS NULL AND NOT (type <=> 'purchase'), struct(*), NULL) AS _unnamed"
    return latest_statements(
        _normalize_transactions(raw, timezone).selectExpr("*", null_id_key),
        "type",
        "_unnamed",
    ).drop("_unnamed")


def latest_statements(records: DataFrame, *per: str) -> DataFrame:
    """Return the latest record for each transaction id and `per` columns, breaking ties by largest amount."""
    return deduplicate_by_key(
        records,
        ["transaction_id", *per],
        ["transaction_timestamp", "amount", "customer_id"],
    )


def spend(raw: DataFrame) -> DataFrame:
    """Deduplicate to one row per day and campaign, keeping the highest-cost row rather than summing."""
    daily_spend = raw.withColumnRenamed("date", "spend_date")
    return deduplicate_by_key(
        daily_spend, ["spend_date", "campaign"], ["cost", "clicks", "impressions"]
    )


def events(
    raw: DataFrame, timezone: str = "UTC", *, keep_repeats: bool = False
) -> DataFrame:
    """Return distinct product events, with names and UTM tags lowercased and empty tags set to null.

    `keep_repeats` skips deduplication, avoiding a shuffle of the largest feed for callers that only
    compute min/max aggregates.
    """
    cleaned = raw.selectExpr(
        "event_timestamp",
        "user_id",
        "lower(event_name) AS event_name",
        *(
            f"lower(nullif({tag}, '')) AS {tag}"
            for tag in ("utm_source", "utm_medium", "utm_campaign")
        ),
    )
    if not keep_repeats:
        cleaned = cleaned.distinct()
    return cleaned.withColumn("event_date", local_date("event_timestamp", timezone))


def customers(raw: DataFrame) -> DataFrame:
    """Return the earliest record for each customer, with `country` uppercased and `channel` lowercased."""
    fields = ("signup_date", "country", "acquisition_channel")
    nulls_last = ", ".join(f"{name} IS NULL, {name}" for name in fields)
    return (
        raw.where("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(F.expr(f"min(struct({nulls_last})) AS entry"))
        .selectExpr(
            "customer_id",
            "entry.signup_date",
            "upper(entry.country) AS country",
            "lower(entry.acquisition_channel) AS channel",
        )
    )


def _normalize_transactions(raw: DataFrame, timezone: str) -> DataFrame:
    return raw.select(
        "transaction_id",
        "customer_id",
        F.col("transaction_date").alias("transaction_timestamp"),
        local_date("transaction_date", timezone).alias("transaction_date"),
        "amount",
        F.lower("type").alias("type"),
    )
