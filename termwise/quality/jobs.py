"""Jobs that validate, monitor and audit the raw feeds and the models built from them."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from termwise.functions.dates import end_of_utc_day
from termwise.models import attribution, end_of_day, lifecycle, metrics
from termwise.models.derived import Models
from termwise.operators.rows import union_by_name
from termwise.quality import anomalies, audits, consistency, freshness, quarantine
from termwise.quality.checks import build_check_report
from termwise.quality.declared import CHECKS, NON_NEGATIVE_MRR_CHECK
from termwise.session import run_concurrently
from termwise.settings import DEFAULT_SETTINGS, Settings
from termwise.sources.feeds import Feeds
from termwise.sources.scratch import materialize
from termwise.sources.warehouse import Warehouse


def staging_checks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the declared checks on the four staging models and return one pass/fail row per check."""
    return build_check_report(_get_staging_models(spark, data_dir, settings), CHECKS)


def model_checks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the declared checks on the two end-of-day tables, the attribution table and the KPIs."""
    models = Models.open(spark, data_dir, settings)
    # Several checks scan each model, so materialize the compact upstream DataFrames first.
    changes, user_attribution = run_concurrently(
        spark,
        lambda df: materialize(df, "model"),
        [models.changes, models.user_attribution],
    )
    kpis = metrics.daily_kpis(
        changes, models.spend, user_attribution, settings.ltv_window_days
    )
    tables = {
        end_of_day.NAME: end_of_day.customer_days(changes),
        lifecycle.NAME: lifecycle.enriched_days(changes),
        attribution.MODEL_NAME: user_attribution,
        metrics.NAME: materialize(kpis, "model"),
    }
    return build_check_report(tables, CHECKS)


def negative_mrr_days(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the customer-days whose effective subscription version has negative MRR."""
    return NON_NEGATIVE_MRR_CHECK.failing(
        Models.open(spark, data_dir, settings).customer_days
    )


def unaccepted_values(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the occurrences of each status and event name that fails its accepted-values check."""
    models = Models.open(spark, data_dir, settings)
    return audits.unknown_values(models.subscriptions, models.states, models.events)


def quarantine_staged_rows(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each staging model split into valid and quarantined rows, and count the rows per reason."""
    warehouse = Warehouse(spark, output_dir)
    staging_models = _get_staging_models(spark, data_dir, settings)

    def validate_and_write(name: str) -> DataFrame:
        table = warehouse.table(f"{name}_screened", quarantine.LAYOUT)
        stored = union_by_name(
            quarantine.split(table, staging_models[name], CHECKS[name])
        )
        return stored.selectExpr(f"'{name}' AS model_name", "reason")

    reasons = union_by_name(run_concurrently(spark, validate_and_write, staging_models))
    return (
        reasons.groupBy("model_name", "reason")
        .count()
        .withColumnRenamed("count", "records")
    )


def source_freshness(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Classify each raw feed as fresh, late or stale at the report time of the as-of date."""
    return freshness.freshness(
        Feeds.open(spark, data_dir), freshness.report_time(settings.as_of)
    )


def freshness_escalations(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    first_check: datetime = datetime(2024, 1, 2, tzinfo=UTC),
    every_hours: int = 6,
) -> DataFrame:
    """Backtest the freshness policy to see how often it would have alerted or escalated."""
    feeds = Feeds.open(spark, data_dir)
    return freshness.backtest(
        feeds, first_check, freshness.report_time(settings.as_of), every_hours
    )


def kpi_weekday_anomalies(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag drops and spikes in active subscriptions, MRR change and churn against same-weekday baselines."""
    changes = Models.open(spark, data_dir, settings).changes
    return anomalies.detect_kpi_anomalies(metrics.daily_subscription_activity(changes))


def feed_volume_anomalies(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag drops and spikes in each raw feed's daily row count against its same-weekday baseline."""
    return anomalies.detect_volume_anomalies(
        Feeds.open(spark, data_dir), settings.as_of
    )


def spend_outages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the date ranges with no marketing spend, overall and per campaign."""
    return anomalies.find_spend_gaps(
        Models.open(spark, data_dir, settings).spend, settings.as_of
    )


def duplicate_raw_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate keys in the payment and spend feeds, distinguishing resends from conflicting restatements."""
    feeds = Feeds.open(spark, data_dir)
    return audits.repeated_raw_keys(
        feeds["raw_transactions"], feeds["raw_marketing_spend"]
    )


def customer_id_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count customer IDs by the feeds they appear in, to verify that the feeds share a join key."""
    models = Models.open(spark, data_dir, settings)
    return audits.id_coverage(
        models.touches_with_repeats,
        models.subscriptions_with_repeats,
        models.purchases,
        models.feeds["raw_customers"],
    )


def late_arrival_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure how late subscription versions arrive, to check that the merge lookback window is long enough."""
    return audits.arrival_lags(
        Models.open(spark, data_dir, settings).subscriptions, settings
    )


def mrr_ledger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the MRR ledger events whose balance is inconsistent with the previous balance."""
    return audits.ledger_breaks(Feeds.open(spark, data_dir)["raw_subscription_events"])


def ledger_billing_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return customers whose MRR differs between the manually maintained ledger and billing on the as-of date."""
    models = Models.open(spark, data_dir, settings)
    ledger = models.feeds["raw_subscription_events"]
    return consistency.find_ledger_mismatches(
        ledger, models.current_states, end_of_utc_day(settings.as_of)
    )


def kpi_restatements(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the daily subscription KPIs that late-arriving data has changed since last month's close."""
    models = Models.open(spark, data_dir, settings)
    reported = models.months_back(1)
    restated = Models(models.feeds, reported.settings)
    return consistency.find_restatements(
        *(
            metrics.daily_subscription_activity(version.changes)
            for version in (reported, restated)
        )
    )


def snapshot_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changes between billing exports that the subscription history misses or misinterprets."""
    return consistency.find_missed_changes(
        Feeds.open(spark, data_dir)["subscription_exports"]
    )


def _get_staging_models(
    spark: SparkSession, data_dir: str, settings: Settings
) -> dict[str, DataFrame]:
    models = Models.open(spark, data_dir, settings)
    return {
        "stage_subscriptions": models.subscriptions,
        "stage_transactions": models.purchases,
        "stage_marketing_spend": models.spend,
        "stage_events": models.events,
    }
