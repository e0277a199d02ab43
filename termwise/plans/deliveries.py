"""Ingestion of raw file deliveries. Each feed is staged or rejected independently of the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termwise.functions.columns import literal
from termwise.functions.money import MONEY
from termwise.operators.rows import union_by_name
from termwise.plans import catalog
from termwise.session import run_concurrently
from termwise.settings import Settings
from termwise.sources.feeds import Feeds, feed_schema
from termwise.sources.intake import find_invalid_columns

# Amount and load time columns of each staging model, used for control totals that the sender can reconcile against.
_CONTROL_COLUMNS = {
    "stage_subscriptions": ("mrr", "updated_at"),
    "stage_transactions": ("amount", "transaction_timestamp"),
    "stage_marketing_spend": ("cost", "spend_date"),
    "stage_events": (None, "event_timestamp"),
}


def ingest_delivery(
    spark: SparkSession, delivery_dir: str, settings: Settings, view_prefix: str = ""
) -> DataFrame:
    """Validate the four core feeds in a directory, and return the `outcome` for each.

    A feed with a missing column or a value that cannot be cast is marked 'refused', with the invalid
    columns listed in `bad_columns`. A valid feed is marked 'staged', reported with control totals, and
    registered as a temporary view named `view_prefix` followed by its staging model's name.
    """

    def ingest_feed(model: catalog.Model) -> DataFrame:
        (feed,) = model.reads
        raw_df = spark.read.option("mergeSchema", True).parquet(
            f"{delivery_dir}/{feed}.parquet"
        )
        if invalid_columns := find_invalid_columns(raw_df, feed_schema(feed)):
            return _build_outcome_row(spark.range(1), feed, ",".join(invalid_columns))
        staged_df = model.derive(settings, Feeds.from_frames(**{feed: raw_df})[feed])
        staged_df.createOrReplaceTempView(f"{view_prefix}{model.name}")
        amount_col, load_time_col = _CONTROL_COLUMNS[model.name]
        total_sql = f"coalesce(sum({amount_col}), 0)" if amount_col else "NULL"
        return _build_outcome_row(
            staged_df,
            feed,
            None,
            "count(*)",
            total_sql,
            f"count(DISTINCT {load_time_col})",
        )

    return union_by_name(
        run_concurrently(spark, ingest_feed, catalog.select("layer:staging"))
    )


def _build_outcome_row(
    df: DataFrame,
    feed: str,
    invalid_columns: str | None,
    row_count_sql: str = "NULL",
    total_sql: str = "NULL",
    load_count_sql: str = "NULL",
) -> DataFrame:
    return df.selectExpr(
        f"'{feed}' AS source_name",
        f"'{'refused' if invalid_columns else 'staged'}' AS outcome",
        f"string({literal(invalid_columns)}) AS bad_columns",
        f"bigint({row_count_sql}) AS row_count",
        f"CAST({total_sql} AS {MONEY}) AS total",
        f"bigint({load_count_sql}) AS load_values",
    )
