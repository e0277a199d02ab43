"""Tests for shuffle volume and per-task row counts in jobs that use the end-of-day table."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from termwise import Models
from termwise.models import attribution, end_of_day
from termwise.operators import sizing, skew
from termwise.operators.spans import collapse_days, repartition_by_week
from termwise.plans import catalog
from termwise.quality.declared import UNIQUE_CUSTOMER_DAY_CHECK
from termwise.registry import JOBS
from termwise.settings import DEFAULT_SETTINGS
from termwise.sources import scratch
from termwise.sources.feeds import SCHEMAS
from termwise.streaming.attribution import UserAttribution
from termwise.streaming.billing import EndOfDay
from termwise.streaming.events import HourlyFunnel
from tests.builders import (
    at,
    event,
    feeds,
    make_models,
    rows,
    table,
    version,
    write_feeds,
)

CUSTOMERS, FIRST, LAST = 40, 345, 456
SUBSCRIPTION_TERMS = [
    version(FIRST, LAST, customer=f"c{n}", subscription=f"s{n}")
    for n in range(CUSTOMERS)
]
CUSTOMER_DAYS = CUSTOMERS * (LAST - FIRST + 1)
SHUFFLE_ROW_LIMIT = CUSTOMER_DAYS // 10

pytestmark = pytest.mark.usefixtures("as_if_large")


def get_shuffle_row_counts(plan):
    """Yield the number of rows written by each shuffle in an executed plan."""
    node_name = plan.nodeName()
    if node_name == "Exchange":
        yield plan.metrics().apply("shuffleRecordsWritten").value()
    if node_name == "AdaptiveSparkPlan":
        yield from get_shuffle_row_counts(plan.executedPlan())
    if node_name.endswith("QueryStage"):
        yield from get_shuffle_row_counts(plan.plan())
    for index in range(plan.children().size()):
        yield from get_shuffle_row_counts(plan.children().apply(index))


def measure_shuffles(*dfs):
    """Execute the DataFrames and return the row count of each shuffle."""
    for df in dfs:
        df.collect()
    return [
        count
        for df in dfs
        for count in get_shuffle_row_counts(df._jdf.queryExecution().executedPlan())
    ]


@pytest.fixture
def written(monkeypatch):
    """Capture every DataFrame written to Parquet after this fixture is set up."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def capture_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    return written_dfs


@pytest.fixture
def stored(spark, warehouse, as_if_large):
    eod_table = warehouse.table(end_of_day.NAME, end_of_day.LAYOUT)
    end_of_day.rebuild(
        eod_table,
        make_models(spark, raw_subscriptions=SUBSCRIPTION_TERMS).subscriptions,
        DEFAULT_SETTINGS,
    )
    return eod_table


def test_write_tasks_are_sized_by_expanded_row_count(spark, set_conf):
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    one_week_terms = [version(4, 10, customer=f"c{n}") for n in range(2000)]
    daily_df = end_of_day.expand_days_for_write(
        make_models(spark, raw_subscriptions=one_week_terms).states
    )
    partition_sizes = [
        size
        for _, size in rows(
            daily_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
    ]
    assert sum(partition_sizes) == 14_000
    assert max(partition_sizes) < 1_400


def test_stored_daily_rows_are_collapsed_before_shuffle(stored):
    daily_df = stored.read_as_written()
    assert rows(daily_df) == rows(stored.read())
    assert daily_df.rdd.getNumPartitions() > 1
    assert (
        max(measure_shuffles(collapse_days(daily_df, "customer_id")))
        < SHUFFLE_ROW_LIMIT
    )


def test_uniqueness_check_on_valid_table_does_not_shuffle_daily_rows(stored):
    assert (
        max(
            measure_shuffles(
                UNIQUE_CUSTOMER_DAY_CHECK.failing(stored.read_as_written())
            ),
            default=0,
        )
        < SHUFFLE_ROW_LIMIT
    )


def test_uniqueness_check_shuffles_only_days_near_a_duplicate(stored):
    daily_df = stored.read_as_written().union(
        stored.read([str(DEFAULT_SETTINGS.as_of)]).where("customer_id = 'c0'")
    )
    duplicates_df = UNIQUE_CUSTOMER_DAY_CHECK.failing(daily_df)
    assert max(measure_shuffles(duplicates_df)) < SHUFFLE_ROW_LIMIT
    assert rows(duplicates_df) == [("c0", DEFAULT_SETTINGS.as_of, 2)]


def test_merge_does_not_shuffle_daily_rows(spark, stored, written):
    end_of_day.merge_recent(
        stored,
        make_models(spark, raw_subscriptions=SUBSCRIPTION_TERMS[::2]).subscriptions,
        DEFAULT_SETTINGS,
    )
    assert max(measure_shuffles(*written)) < SHUFFLE_ROW_LIMIT
    assert stored.read().count() == CUSTOMER_DAYS


def test_merge_scans_feed_once(spark, stored, written, tmp_path):
    models = Models.open(
        spark,
        write_feeds(tmp_path / "feeds", raw_subscriptions=SUBSCRIPTION_TERMS),
        DEFAULT_SETTINGS,
    )
    end_of_day.merge_recent(stored, models.subscriptions_with_repeats, DEFAULT_SETTINGS)
    plans = "".join(df._jdf.queryExecution().sparkPlan().toString() for df in written)
    assert (
        sum(
            "FileScan" in line and "current_term_end#" in line
            for line in plans.splitlines()
        )
        == 1
    )


def test_reading_and_compacting_revisions_does_not_shuffle_daily_rows(
    spark, warehouse, written
):
    sink = EndOfDay(warehouse, DEFAULT_SETTINGS)
    sink.apply(make_models(spark, raw_subscriptions=SUBSCRIPTION_TERMS[:20]))
    sink.apply(
        make_models(
            spark,
            raw_subscriptions=[
                *SUBSCRIPTION_TERMS[20:],
                version(FIRST, FIRST + 9, mrr=11, customer="c0"),
            ],
        )
    )
    assert max(measure_shuffles(sink.read())) < SHUFFLE_ROW_LIMIT
    written.clear()
    sink.rows.compact(max_writes=1)
    assert max(measure_shuffles(*written)) < SHUFFLE_ROW_LIMIT
    assert rows(sink.read(), "count(*)", "count_if(mrr = 11)") == [(CUSTOMER_DAYS, 10)]


@pytest.mark.parametrize(
    "name",
    [
        "eod_status_incremental",
        "duplicate_customer_days",
        "incremental_drift_audit",
        "subscriptions_eod_status",
        "eod_schema_sync",
        "eod_range_read",
    ],
)
def test_job_does_not_shuffle_daily_rows(spark, written, tmp_path, name):
    result_df = JOBS[name](
        spark, write_feeds(tmp_path / "feeds", raw_subscriptions=SUBSCRIPTION_TERMS)
    )
    assert max(measure_shuffles(result_df, *written)) < SHUFFLE_ROW_LIMIT


def test_skewed_week_in_small_export_is_split_across_tasks(
    spark, set_conf, monkeypatch, tmp_path
):
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    monkeypatch.setattr(sizing, "SMALL_INPUT_BYTES", 1 << 30)
    export = [
        {**version(4, 10, customer=f"c{n}"), "exported_at": at(10)} for n in range(1000)
    ]
    daily_df = JOBS["eod_merge_over_exports"](
        spark, write_feeds(tmp_path / "feeds", subscription_exports=export)
    )
    task_counts_df = (
        daily_df.selectExpr("substring_index(input_file_name(), '/', -1) AS task")
        .groupBy("task")
        .count()
    )
    assert rows(task_counts_df, "sum(count)", "max(count) < 1400") == [(7000, True)]


def test_initial_load_of_revision_table_shuffles_once(spark, warehouse, written):
    revision_table = UserAttribution(warehouse, DEFAULT_SETTINGS).rows
    revision_table.revise(
        None, spark.range(100).selectExpr("string(id) AS customer_id")
    )
    assert measure_shuffles(*written) == [100]
    assert revision_table.read().count() == 100


def test_cached_micro_batch_has_small_memory_footprint(spark, warehouse, tmp_path):
    visits = [
        event(at(1, micros=n), "page_view", "newsletter", "email", "spring_sale")
        for n in range(5000)
    ]
    (tmp_path / "raw_events").mkdir()
    pq.write_table(
        table(SCHEMAS["raw_events"], visits), tmp_path / "raw_events" / "0.parquet"
    )

    def get_cached_rdd_sizes():
        return {
            info.id(): info.memSize()
            for info in spark.sparkContext._jsc.sc().getRDDStorageInfo()
        }

    cached_before = get_cached_rdd_sizes()
    cache_sizes = []

    class CacheMeasuringSink(HourlyFunnel):
        def apply(self, batch):
            super().apply(batch)
            cache_sizes.extend(
                size
                for rdd_id, size in get_cached_rdd_sizes().items()
                if rdd_id not in cached_before
            )

    sink = CacheMeasuringSink(warehouse, DEFAULT_SETTINGS)
    sink.watch(str(tmp_path)).awaitTermination()
    assert rows(sink.read(), "events") == [(len(visits),)]
    assert 0 < sum(cache_sizes) < 40 * len(visits)


def test_merge_shuffles_each_version_once(spark, stored, written):
    end_of_day.merge_recent(
        stored,
        make_models(
            spark, raw_subscriptions=SUBSCRIPTION_TERMS
        ).subscriptions_with_repeats,
        DEFAULT_SETTINGS,
    )
    assert measure_shuffles(written[0]) == [CUSTOMERS]


@pytest.mark.parametrize("customer", ["crowded", None])
def test_hot_key_versions_are_reduced_before_shuffle(
    spark, warehouse, written, customer
):
    hot_key_versions = [
        version(LAST - 1, LAST, mrr=n, customer=customer) for n in range(500)
    ]
    models = make_models(spark, raw_subscriptions=SUBSCRIPTION_TERMS + hot_key_versions)
    eod_table = warehouse.table(end_of_day.NAME, end_of_day.LAYOUT)
    end_of_day.rebuild(eod_table, models.subscriptions_with_repeats, DEFAULT_SETTINGS)
    assert sum(measure_shuffles(written[0])) < 2 * CUSTOMERS
    states_df = end_of_day.build_state_spans(
        models.subscriptions, DEFAULT_SETTINGS.as_of
    )
    assert rows(eod_table.read()) == rows(end_of_day.customer_days(states_df))


def test_daily_rows_read_in_parts_are_collapsed_with_one_shuffle(stored):
    part_dfs = stored.read_parts()
    spans_df = collapse_days(part_dfs, "customer_id")
    assert [count < SHUFFLE_ROW_LIMIT for count in measure_shuffles(spans_df)] == [True]
    assert rows(spans_df) == rows(collapse_days(stored.read(), "customer_id"))
    counts_df = sizing.union_preserving_partitions(
        [df.groupBy("customer_id").count() for df in part_dfs]
    )
    assert counts_df.rdd.getNumPartitions() == len(part_dfs) > 1


def test_collapse_days_deduplicates_across_parts_except_null_keys(spark):
    part_df = spark.sql(
        "VALUES ('a', DATE '2024-01-01'), (NULL, DATE '2024-01-01') AS days(key, date)"
    )
    assert rows(collapse_days([part_df, part_df], "key"), "count(key)", "count(*)") == [
        (1, 3)
    ]


def test_merge_scratch_files_use_table_compression_codec(
    spark, stored, monkeypatch, tmp_path
):
    monkeypatch.setattr(scratch, "_shared_root", lambda _: str(tmp_path / "working"))
    end_of_day.merge_recent(
        stored,
        make_models(spark, raw_subscriptions=SUBSCRIPTION_TERMS).subscriptions,
        DEFAULT_SETTINGS,
    )
    files = (tmp_path / "working").rglob("*.parquet")
    row_groups = [
        group
        for path in files
        for group in pq.read_metadata(path).to_dict()["row_groups"]
    ]
    assert {
        column["compression"] for group in row_groups for column in group["columns"]
    } == {"ZSTD"}


def test_attribution_shuffles_only_touches_near_first_purchase(spark):
    visits_df = spark.range(0, 8000, numPartitions=4).selectExpr(
        "string(id DIV 800) AS user_id",
        "timestamp_seconds(id % 800 * 86400) AS event_timestamp",
        "date_from_unix_date(int(id % 800)) AS event_date",
        *(
            f"'other' AS {name}"
            for name in ("event_name", "utm_source", "utm_medium", "utm_campaign")
        ),
    )
    purchases_df = spark.range(9).selectExpr(
        "string(id) AS customer_id",
        "timestamp_seconds((823 + id) * 86400) AS transaction_timestamp",
        "date_from_unix_date(int(823 + id)) AS transaction_date",
    )
    (model,) = catalog.select("domain:growth")
    attributed_df = model.derive(DEFAULT_SETTINGS, visits_df, purchases_df)
    assert max(measure_shuffles(attributed_df)) < 800
    assert rows(attributed_df) == rows(
        attribution.user_attribution(attribution.touches(visits_df), purchases_df, 30)
    )
    assert rows(attributed_df, "count(*)", "count(purchase_ts)") == [(10, 7)]


@pytest.mark.parametrize("lookback_days", [0, 30])
def test_clustered_attribution_matches_unclustered(spark, tangled_dir, lookback_days):
    models = Models.open(spark, tangled_dir, DEFAULT_SETTINGS)
    inputs = models.touches, models.purchases, lookback_days
    assert rows(attribution.user_attribution(*inputs, clustered=True)) == rows(
        attribution.user_attribution(*inputs)
    )


def test_reduce_by_key_colocates_regular_keys_and_keeps_hot_keys_distributed(
    spark, eight_tasks
):
    pairs_df = spark.range(800).selectExpr(
        "IF(id < 200, id DIV 20, NULL) AS key", "id DIV 2 AS value"
    )
    distinct_df = skew.reduce_by_key(pairs_df, "key", lambda df: df.distinct())
    tasks_per_key_df = (
        distinct_df.selectExpr("key", "spark_partition_id() AS task")
        .distinct()
        .groupBy("key")
        .count()
    )
    assert rows(distinct_df) == rows(pairs_df.distinct())
    assert rows(tasks_per_key_df.where("count > 1"), "key") == [(None,)]


def test_state_spans_reuse_staging_shuffle(spark):
    (model,) = (
        model for model in catalog.MODELS if model.name == "stage_subscriptions"
    )
    versions_df = model.derive(
        DEFAULT_SETTINGS,
        feeds(spark, raw_subscriptions=SUBSCRIPTION_TERMS * 2)["raw_subscriptions"],
    )
    assert measure_shuffles(
        end_of_day.build_state_spans(
            versions_df, DEFAULT_SETTINGS.as_of, hot=skew.NO_HOT_KEYS
        )
    ) == [2 * CUSTOMERS]
    assert versions_df.count() == CUSTOMERS


def test_stored_customer_ids_use_delta_encoding(stored):
    path = stored.read([str(DEFAULT_SETTINGS.as_of)]).inputFiles()[0]
    column_metadata = (
        pq.read_metadata(path.removeprefix("file://")).row_group(0).column(0)
    )
    assert column_metadata.path_in_schema == "customer_id"
    assert "DELTA_BYTE_ARRAY" in column_metadata.encodings


def test_write_uses_int64_timestamps_and_leaves_session_conf_unset(
    spark, set_conf, stored
):
    conf_key = "spark.sql.parquet.outputTimestampType"
    set_conf(conf_key, "INT96")
    spark.conf.unset(conf_key)
    original_df = stored.read([str(DEFAULT_SETTINGS.as_of)])
    stored.replace(original_df)
    parquet_schema = pq.read_metadata(
        stored.read().inputFiles()[0].removeprefix("file://")
    ).schema
    assert [
        column.physical_type for column in parquet_schema if column.name == "updated_at"
    ] == ["INT64"]
    assert rows(stored.read()) == rows(original_df)
    assert spark.conf.get(conf_key, None) is None


def test_export_merge_does_not_sort_daily_rows(spark, written, tmp_path):
    exports = [
        {**term, "exported_at": at(day)}
        for term in SUBSCRIPTION_TERMS
        for day in (LAST - 30, LAST)
    ]
    daily_df = JOBS["eod_merge_over_exports"](
        spark, write_feeds(tmp_path / "feeds", subscription_exports=exports)
    )
    plans = "".join(
        df._jdf.queryExecution().optimizedPlan().toString() for df in written
    )
    assert "Sort [date" not in plans
    assert daily_df.count() == CUSTOMER_DAYS


def test_merged_files_stay_sorted_with_multiple_null_customer_ids(spark, stored):
    for subscription in "bca":
        null_customer_term = version(
            LAST - 40, LAST, customer=None, subscription=subscription
        )
        end_of_day.merge_recent(
            stored,
            make_models(
                spark, raw_subscriptions=[*SUBSCRIPTION_TERMS[::2], null_customer_term]
            ).subscriptions,
            DEFAULT_SETTINGS,
        )
    for path in stored.read().inputFiles():
        records = pq.ParquetFile(path.removeprefix("file://")).read().to_pylist()
        sort_keys = [
            (record["customer_id"] or "", record["subscription_id"])
            for record in records
        ]
        assert sort_keys == sorted(sort_keys)
    assert stored.read().count() == CUSTOMER_DAYS + 3 * 41


def test_dates_per_write_task_are_bounded_for_long_sparse_history(spark):
    daily_df = end_of_day.expand_days_for_write(
        make_models(
            spark, as_of=LAST, raw_subscriptions=[version(LAST - 999, LAST)]
        ).states
    )
    task_counts_df = (
        daily_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert rows(task_counts_df, "sum(count)", "max(count) <= 84") == [(1000, True)]


def test_presorted_write_inherits_conf_and_leaves_session_unchanged(
    spark, set_conf, warehouse, written
):
    set_conf("spark.sql.session.timeZone", "Asia/Tokyo")
    original_conf = spark.conf.getAll
    eod_table = warehouse.table(end_of_day.NAME, end_of_day.LAYOUT)
    input_df = spark.range(0, 6, numPartitions=1).selectExpr(
        "id AS customer_id", "date_from_unix_date(id % 3) AS date"
    )
    eod_table.replace(input_df, in_order=True)
    assert (
        written[0].sparkSession.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    )
    assert rows(eod_table.read()) == rows(input_df)
    assert len(eod_table.read().inputFiles()) == 3
    assert spark.conf.getAll == original_conf
    assert not spark.catalog.listTables("global_temp", "rows_*")


def test_merge_does_not_read_or_write_column_dropped_from_model(
    spark, written, tmp_path
):
    terms = [{**term, "updated_at": at(FIRST)} for term in SUBSCRIPTION_TERMS]
    daily_df = JOBS["eod_schema_sync"](
        spark, write_feeds(tmp_path / "feeds", raw_subscriptions=terms)
    )
    assert not any({"is_trial", "updated_at"} <= set(df.columns) for df in written)
    assert "updated_at" not in written[-2]._jdf.queryExecution().sparkPlan().toString()
    assert rows(daily_df, "count(*)", "count(is_trial)") == [
        (CUSTOMER_DAYS, CUSTOMERS * (61 + 31))
    ]


def test_range_read_job_avoids_sorting_daily_rows_and_reads_one_month(
    spark, written, tmp_path
):
    report_df = JOBS["eod_range_read"](
        spark, write_feeds(tmp_path / "feeds", raw_subscriptions=SUBSCRIPTION_TERMS)
    )
    assert (
        "Sort [date" not in written[-1]._jdf.queryExecution().optimizedPlan().toString()
    )
    assert (
        int(
            written[-1].sparkSession.conf.get(
                "spark.sql.maxConcurrentOutputFileWriters"
            )
        )
        > 84
    )
    assert len({path.split("/")[-2] for path in report_df.inputFiles()}) == 31
    assert rows(report_df, "count(*)", "sum(customers)") == [(31, 31 * CUSTOMERS)]


def test_small_advisory_partition_size_does_not_create_many_small_files(
    spark, set_conf, tmp_path
):
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    terms = [version(LAST - 1, LAST, customer=f"c{n}") for n in range(1000)]
    report_df = JOBS["eod_range_read"](
        spark, write_feeds(tmp_path / "feeds", raw_subscriptions=terms)
    )
    assert len(report_df.inputFiles()) <= 2 * 4 * spark.sparkContext.defaultParallelism
    assert rows(report_df, "count(*)", "sum(customers)") == [(2, 2000)]


def test_highly_compressible_spans_are_shuffled_by_multiple_tasks(spark):
    date_literal = "DATE '2024-01-01'"
    spans_df = spark.range(0, 200_000, numPartitions=1).selectExpr(
        "id", f"{date_literal} AS first_date", f"{date_literal} AS last_date"
    )
    repartitioned_df = repartition_by_week(spans_df, "id")
    stored_df = spark.read.parquet(*repartitioned_df.inputFiles())
    task_counts_df = (
        stored_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert rows(task_counts_df, "sum(count)", "max(count) <= 50000") == [
        (200_000, True)
    ]
    assert rows(repartitioned_df, "count(*)", "count(DISTINCT id)") == [
        (200_000, 200_000)
    ]
