"""Jobs that each build one core model from a directory of raw feeds.

Jobs that persist their result write it under `output_dir`, or to a new directory in shared scratch
storage by default, and return the persisted rows.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from termwise.functions.dates import end_of_utc_day
from termwise.models import (
    attribution,
    coverage,
    end_of_day,
    lifecycle,
    metrics,
    snapshot,
)
from termwise.models.derived import Models
from termwise.settings import DEFAULT_SETTINGS, Settings
from termwise.sources.feeds import Feeds
from termwise.sources.warehouse import Warehouse


def stage_subscriptions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the billing feed as a view with one row per distinct subscription version."""
    return _publish_view(
        Models.open(spark, data_dir, settings).subscriptions, "stage_subscriptions"
    )


def stage_transactions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the payment feed as a view with the latest record for each purchase."""
    return _publish_view(
        Models.open(spark, data_dir, settings).purchases, "stage_transactions"
    )


def stage_marketing_spend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the spend feed as a view with one row per day and campaign."""
    return _publish_view(
        Models.open(spark, data_dir, settings).spend, "stage_marketing_spend"
    )


def stage_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the normalised, deduplicated product events as a view."""
    return _publish_view(Models.open(spark, data_dir, settings).events, "stage_events")


def subscriptions_eod_status(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Overwrite the end-of-day table with one subscription state per customer and day, partitioned by date."""
    table = Warehouse(spark, output_dir).table(end_of_day.NAME, end_of_day.LAYOUT)
    end_of_day.rebuild(
        table,
        Models.open(spark, data_dir, settings).subscriptions_with_repeats,
        settings,
    )
    return table.read()


def subscriptions_eod_enriched(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each customer-day with its lifecycle flags, billing cycle and customer class."""
    enriched = Models.open(spark, data_dir, settings).enriched_days
    return Warehouse(spark, output_dir).store(lifecycle.NAME, enriched)


def fact_user_attribution(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the marketing touch attributed to each customer's first visit, trial and first purchase."""
    user_attribution = Models.open(spark, data_dir, settings).user_attribution
    return Warehouse(spark, output_dir).store(attribution.MODEL_NAME, user_attribution)


def subscription_metrics_daily(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the daily KPIs: subscriptions, MRR change, trials, acquisition cost, ARPU, churn and LTV."""
    return Warehouse(spark, output_dir).store(
        metrics.NAME, Models.open(spark, data_dir, settings).daily_kpis
    )


def metrics_daily_local_timezone(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    timezone: str = "America/New_York",
) -> DataFrame:
    """Return the daily KPIs with day boundaries in `timezone`, accounting for daylight saving time."""
    return Models.open(spark, data_dir, replace(settings, timezone=timezone)).daily_kpis


def daily_acquisition_cost(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return daily spend, new customers and acquisition cost, including days with no subscribers."""
    models = Models.open(spark, data_dir, settings)
    return metrics.acquisition_cost(models.spend, models.acquisitions)


def touch_log(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return all cleaned events, classified as paid or organic traffic."""
    return Models.open(spark, data_dir, settings).touches


def purchase_touch_candidates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return all touches in the lookback window before each customer's first purchase, to audit attribution."""
    return Models.open(spark, data_dir, settings).purchase_candidates


def calendar_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the versions, subscriptions and customers covering each calendar day, to detect billing gaps."""
    return coverage.compute_daily_coverage(
        Models.open(spark, data_dir, settings).subscriptions, settings.as_of
    )


def customer_day_candidates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank the subscription versions by precedence for each customer-day on which several overlap."""
    models = Models.open(spark, data_dir, settings)
    hot_key_condition = models.feeds.hot_customers("raw_subscriptions")
    return coverage.rank_overlapping_versions(
        models.subscriptions, settings.as_of, hot_key_condition
    )


def parallel_subscription_days(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the days on which a customer pays for multiple subscriptions, with the unreported MRR."""
    versions = Models.open(spark, data_dir, settings).subscriptions_with_repeats
    return coverage.find_parallel_subscriptions(versions, settings.as_of)


def status_islands(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each customer's intervals of unchanged status, with their length and billing cycle count."""
    return lifecycle.build_status_intervals(
        Models.open(spark, data_dir, settings).changes
    )


def subscription_snapshot_initial(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Initialise the subscription history from the billing feed, with one open version per subscription."""
    raw = Feeds.open(spark, data_dir)["raw_subscriptions"]
    table = Warehouse(spark, output_dir).table(snapshot.NAME, snapshot.LAYOUT)
    snapshot.apply_snapshot(table, raw, end_of_utc_day(settings.as_of))
    return table.read().select(*raw.columns, "scd_id", "valid_from", "valid_to")


def subscription_snapshot_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Snapshot each billing export in chronological order, recording changes and hard deletes."""
    table = Warehouse(spark, output_dir).table(snapshot.NAME, snapshot.LAYOUT)
    snapshot.snapshot_pending_exports(
        table, Feeds.open(spark, data_dir)["subscription_exports"]
    )
    return table.read().drop("is_latest", "scd_id")


def _publish_view(rows: DataFrame, name: str) -> DataFrame:
    rows.createOrReplaceTempView(name)
    return rows
