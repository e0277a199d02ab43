"""Jobs that publish the tables of several areas and then report on them.

Tables go under `output_dir`, or else into a new folder of the shared working space.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from termwise.abuse import jobs as abuse
from termwise.areas import jobs as areas
from termwise.marts import jobs as marts
from termwise.models import jobs as models
from termwise.models import lifecycle
from termwise.operators.rows import union_by_name
from termwise.oversight.published import store_scorecard
from termwise.plans import jobs as plans
from termwise.plans.build import BuildOptions, build
from termwise.predictions import jobs as predictions
from termwise.quality import freshness
from termwise.quality.stored import check_stored_tables
from termwise.session import run_concurrently
from termwise.settings import DEFAULT_SETTINGS, Settings
from termwise.sources.feeds import Feeds
from termwise.sources.warehouse import Warehouse

# The column of the build report for the failures of each kind of check.
_FAILURE_COLUMNS = {
    "unique_combination": "duplicate_keys",
    "not_null": "null_customers",
    "accepted_values": "unaccepted_values",
    "invariant": "invariant_failures",
}


def sales_support_build(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    freshness_limits: freshness.Limits = freshness.AREA_LIMITS,
) -> DataFrame:
    """Build and test the sales and support areas, and report the rows and failures of their six tables.

    The end-of-day tables are read as they are stored, and built only if they are absent. The
    freshness of the two feeds is stored as `area_freshness`.
    """
    feeds = Feeds.open(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    report = freshness.freshness(
        feeds, freshness.report_time(settings.as_of), freshness_limits
    )
    warehouse.store("area_freshness", report)
    if not warehouse.table(lifecycle.NAME).exists:
        build(feeds, warehouse, settings, BuildOptions(select="layer:intermediate"))
    failures = [
        f"get(filter(checks, check -> check.check_name = '{kind}').failures, 0) AS {column}"
        for kind, column in _FAILURE_COLUMNS.items()
    ]
    return union_by_name(
        build(feeds, warehouse, settings, BuildOptions(select=f"area:{area}"))
        .where("layer != 'staging'")
        .selectExpr("model_name", f"'{area}' AS area", "layer", "row_count", *failures)
        for area in ("support", "sales")
    )


def executive_area_scorecard(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the main mart of every area, then give leadership one row per month from those tables alone."""
    warehouse = Warehouse(spark, output_dir)
    _publish(
        warehouse,
        data_dir,
        settings,
        storing=[
            plans.scheduled_refresh,
            areas.sales_win_loss,
            areas.support_ticket_backlog,
        ],
        reporting=[marts.mrr_bridge_monthly, marts.revenue_recognition_monthly],
    )
    return store_scorecard(warehouse)


def stored_model_checks(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Store the subscription history, the abuse scores, the predictions and two monthly reports, and test them."""
    warehouse = Warehouse(spark, output_dir)
    models.subscription_snapshot_history(spark, data_dir, warehouse.root)
    abuse.trial_abuse_score(spark, data_dir, warehouse.root)
    _publish(
        warehouse,
        data_dir,
        settings,
        storing=[
            predictions.trial_abuse_model,
            predictions.churn_risk_model,
            predictions.lead_quality_model,
            predictions.expansion_potential_model,
        ],
        reporting=[marts.mrr_bridge_monthly, marts.executive_monthly_summary],
    )
    return check_stored_tables(warehouse)


def _publish(
    warehouse: Warehouse,
    data_dir: str,
    settings: Settings,
    storing: list[Callable],
    reporting: list[Callable],
) -> None:
    """Run jobs side by side. Those that do not store their own result have it stored under their name."""

    def run(job: Callable[..., DataFrame]) -> DataFrame:
        if job in storing:
            return job(warehouse.spark, data_dir, settings, warehouse.root)
        return warehouse.store(job.__name__, job(warehouse.spark, data_dir, settings))

    run_concurrently(warehouse.spark, run, storing + reporting)
