"""Tests for cross-session views, delivery ingestion, and reports and data quality checks on stored tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from termwise import Feeds, Settings
from termwise.marts.jobs import executive_monthly_summary
from termwise.models import metrics, snapshot
from termwise.oversight import jobs
from termwise.plans import catalog, views
from termwise.plans.deliveries import ingest_delivery
from termwise.quality.stored import check_stored_tables
from termwise.registry import JOBS
from tests.builders import at, day, event, payment, rows, version, write_feeds
from tests.compare import assert_same_rows

STAGING_MODELS = [
    model
    for model in (*catalog.MODELS, *catalog.AREA_MODELS)
    if model.layer == "staging"
]


@pytest.mark.parametrize("model", STAGING_MODELS, ids=lambda model: model.name)
def test_persistent_view_matches_staging_model(spark, tangled_dir, model):
    feeds = Feeds.open(spark, tangled_dir)
    settings = Settings(day(1), "America/Lima")
    view_df = spark.sql(
        views.build_staging_query(
            model.name, feeds.query(*model.reads), settings.timezone
        )
    )
    assert_same_rows(view_df, model.derive(settings, feeds[model.reads[0]]))


def test_single_job_reads_from_database(spark, tangled_dir):
    Feeds.open(spark, tangled_dir)["raw_events"].createOrReplaceGlobalTempView(
        "raw_events"
    )
    assert_same_rows(
        JOBS["touch_log"](spark, "database:global_temp"),
        JOBS["touch_log"](spark, tangled_dir),
    )


def test_rejected_feed_creates_no_view_and_does_not_block_other_feeds(spark, tmp_path):
    data_dir = write_feeds(tmp_path, raw_transactions=[payment(at(1), 7)] * 2)
    # This file intentionally does not match the feed schema.
    invalid_table = pa.table({"date": ["soon"], "campaign": [1], "cost": ["2"]})
    pq.write_table(invalid_table, f"{data_dir}/raw_marketing_spend.parquet")
    assert rows(ingest_delivery(spark, data_dir, Settings(day(1)), "new_")) == [
        ("raw_events", "staged", None, 0, None, 0),
        ("raw_marketing_spend", "refused", "clicks,date,impressions", None, None, None),
        ("raw_subscriptions", "staged", None, 0, 0, 0),
        ("raw_transactions", "staged", None, 1, 7, 1),
    ]
    assert spark.catalog.tableExists("new_stage_transactions")
    assert not spark.catalog.tableExists("new_stage_marketing_spend")


def test_stored_table_checks_detect_corruption(spark, tangled_dir, warehouse):
    def get_failed_checks(report_df):
        return set(rows(report_df.where("status = 'fail'"), "model_name", "check_name"))

    def corrupt_column(table_name, column, sql_expr):
        warehouse.store(
            table_name,
            warehouse.table(table_name).read().withColumn(column, F.expr(sql_expr)),
        )

    report = jobs.stored_model_checks(
        spark, tangled_dir, output_dir=warehouse.root
    ).toArrow()
    assert report.num_rows == 32 and min(report["rows_checked"].to_pylist()) > 0
    baseline_failures = get_failed_checks(spark.createDataFrame(report))
    assert {model for model, _ in baseline_failures} == {
        "subscription_snapshot_history"
    }

    corrupt_column(
        "mrr_bridge_monthly",
        "closing_mrr",
        "CAST(closing_mrr AS decimal(30,9)) + 0.000000001",
    )
    corrupt_column("churn_risk_model", "churn_probability", "1.001D")
    corrupt_column(snapshot.NAME, "version_no", "1")
    assert get_failed_checks(check_stored_tables(warehouse)) - baseline_failures == {
        ("mrr_bridge_monthly", "balanced"),
        ("churn_risk_model", "in_range"),
        ("subscription_snapshot_history", "unique_combination"),
    }
