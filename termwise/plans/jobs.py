"""Jobs that build and maintain stored tables over one or more runs.

Multi-run jobs replay their runs from a single directory of raw feeds: each earlier run is as of
a month end and sees only the rows loaded by that date. Tables are written under `output_dir`,
which defaults to a new directory in the shared scratch space.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from termwise.functions.columns import exprs
from termwise.functions.dates import to_micros
from termwise.models import end_of_day, metrics, snapshot, staging
from termwise.models.derived import Models
from termwise.operators.rows import union_by_name
from termwise.operators.spans import to_single_day_spans
from termwise.plans import run_log
from termwise.plans.build import BuildOptions, build, refresh
from termwise.quality import audits
from termwise.quality.declared import UNIQUE_CUSTOMER_DAY_CHECK
from termwise.settings import DEFAULT_SETTINGS, Settings
from termwise.sources.feeds import Feeds
from termwise.sources.tables import Table
from termwise.sources.warehouse import Warehouse

# A null customer_id never matches on the merge key, so its daily rows would be inserted again on every run.
_HAS_CUSTOMER_ID = "customer_id IS NOT NULL"


def full_build(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Build and test all eight core models, and report the row count and failed checks for each."""
    feeds = Feeds.open(spark, data_dir)
    results = build(
        feeds, Warehouse(spark, output_dir), settings, BuildOptions(full_refresh=True)
    )
    return results.select(
        "model_name",
        "layer",
        "materialization",
        "row_count",
        "checks_run",
        "checks_failed",
        "failures",
    )


def gated_build(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run a build with quality gates, without and with quarantine, and report each model's outcome."""
    feeds = Feeds.open(spark, data_dir)
    root = Warehouse(spark, output_dir).root
    attempts = {
        "as_delivered": BuildOptions(gated=True),
        "after_quarantine": BuildOptions(gated=True, quarantine=True),
    }
    return union_by_name(
        build(
            feeds, Warehouse(spark, f"{root}/{attempt}"), settings, options
        ).selectExpr(
            f"'{attempt}' AS attempt",
            "model_name",
            "outcome",
            "row_count",
            "checks_failed",
        )
        for attempt, options in attempts.items()
    )


def selector_build(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    select: str = "domain:subscriptions",
) -> DataFrame:
    """Build all core models as of last month, refresh only one layer, domain or area, and return the KPIs."""
    feeds = Feeds.open(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    last_month = settings.months_back(1)
    build(
        feeds.loaded_by(last_month.as_of),
        warehouse,
        last_month,
        BuildOptions(full_refresh=True),
    )
    build(feeds, warehouse, settings, BuildOptions(select=select, full_refresh=True))
    return warehouse.table(metrics.NAME).read()


def scheduled_refresh(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    months: int = 3,
) -> DataFrame:
    """Run the scheduled production refresh for each of the last `months` month ends, and return the final KPIs."""
    return (
        _refresh_monthly(spark, data_dir, settings, output_dir, months)
        .table(metrics.NAME)
        .read()
    )


def run_health_monitor(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    months: int = 2,
) -> DataFrame:
    """Refresh for each of the last `months` month ends, and report trends in status, run time and failed checks."""
    return run_log.health(
        run_log.read_log(
            _refresh_monthly(spark, data_dir, settings, output_dir, months)
        )
    )


def eod_status_incremental(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the end-of-day table as of last month, then update it incrementally by merging recent days."""
    return _build_then_merge(
        Models.open(spark, data_dir, settings), Warehouse(spark, output_dir)
    ).read()


def duplicate_customer_days(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the customer-days that are duplicated in the stored end-of-day table after a merge."""
    table = _build_then_merge(
        Models.open(spark, data_dir, settings), Warehouse(spark, output_dir)
    )
    return UNIQUE_CUSTOMER_DAY_CHECK.failing(table.read_as_written())


def incremental_drift_audit(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Report drift between the incremental end-of-day table and a full refresh, to show when one is needed.

    If `warehouse_dir` is given, the table must already exist there and is audited as is. Otherwise, a table
    is first built as of the previous month end and then updated with a merge.
    """
    models = Models.open(spark, data_dir, settings)
    warehouse = Warehouse(spark, warehouse_dir)
    table = (
        warehouse.table(end_of_day.NAME)
        if warehouse_dir
        else _build_then_merge(models, warehouse)
    )
    return audits.drift(to_single_day_spans(table.read_as_written()), models.states)


def eod_schema_sync(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    added: str = "is_trial",
    removed: str = "updated_at",
) -> DataFrame:
    """Merge into last month's end-of-day table after a schema change that adds one column and drops another."""
    feeds = Feeds.open(spark, data_dir).where(raw_subscriptions=_HAS_CUSTOMER_ID)
    return _build_then_merge(
        Models(feeds, settings),
        Warehouse(spark, output_dir),
        old_columns=[name for name in end_of_day.COLUMNS if name != added],
        new_columns=[name for name in end_of_day.COLUMNS if name != removed],
    ).read()


def eod_merge_over_exports(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Accumulate end-of-day history from billing exports, each a snapshot of the current terms only."""
    table = Warehouse(spark, output_dir).table(
        f"{end_of_day.NAME}_from_exports", end_of_day.LAYOUT
    )
    exports = Feeds.open(spark, data_dir)["subscription_exports"]
    for exported_at, export in snapshot.iter_pending_exports(table, exports):
        versions = staging.subscriptions(
            export.where(_HAS_CUSTOMER_ID), settings.timezone, keep_repeats=True
        )
        end_of_day.merge_recent(
            table,
            versions,
            settings.on(exported_at.date()),
            run_id=to_micros(exported_at),
        )
    return table.read()


def eod_range_read(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the end-of-day table, then report daily customers and MRR, reading only this month's partitions."""
    table = Warehouse(spark, output_dir).table(end_of_day.NAME, end_of_day.LAYOUT)
    end_of_day.rebuild(
        table,
        Models.open(spark, data_dir, settings).subscriptions_with_repeats,
        settings,
    )
    month_to_date = [
        str(settings.as_of.replace(day=day)) for day in range(1, settings.as_of.day + 1)
    ]
    return (
        table.read(month_to_date)
        .groupBy("date", "plan_id", "status")
        .agg(*exprs("count(*) AS customers", "sum(mrr) AS total_mrr"))
    )


def _build_then_merge(
    models: Models,
    warehouse: Warehouse,
    old_columns: Sequence[str] = end_of_day.COLUMNS,
    new_columns: Sequence[str] = end_of_day.COLUMNS,
) -> Table:
    table = warehouse.table(end_of_day.NAME, end_of_day.LAYOUT)
    last_month = models.months_back(1)
    end_of_day.rebuild(
        table,
        last_month.subscriptions_with_repeats,
        last_month.settings,
        columns=old_columns,
    )
    end_of_day.merge_recent(
        table, models.subscriptions_with_repeats, models.settings, columns=new_columns
    )
    return table


def _refresh_monthly(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    output_dir: str | None,
    months: int,
) -> Warehouse:
    feeds = Feeds.open(spark, data_dir).where(raw_subscriptions=_HAS_CUSTOMER_ID)
    warehouse = Warehouse(spark, output_dir)
    for months_ago in reversed(range(months)):
        month_end = settings.months_back(months_ago)
        refresh(feeds.loaded_by(month_end.as_of), warehouse, month_end)
    return warehouse
