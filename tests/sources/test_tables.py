import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from termwise.sources.tables import Layout
from tests.builders import day, make_df, rows

SCHEMA = "date date, name string"
DAILY_LAYOUT = Layout("date", cluster_by=("name",))
INITIAL_ROWS = [(day(1), "a"), (day(1), "b"), (day(2), "c")]


@pytest.fixture
def table(spark, warehouse):
    daily_table = warehouse.table("days", DAILY_LAYOUT)
    daily_table.replace(
        make_df(spark, SCHEMA, INITIAL_ROWS[::-1]).coalesce(1), run_id=1
    )
    return daily_table


def test_reopened_table_retains_rows_partitions_and_run_id(table, warehouse):
    reopened = warehouse.table("days", DAILY_LAYOUT)
    assert (rows(reopened.read()), reopened.partitions, reopened.run_id) == (
        INITIAL_ROWS,
        ["2024-01-01", "2024-01-02"],
        1,
    )


def test_read_does_not_require_layout(table, warehouse):
    assert rows(warehouse.table("days").read()) == INITIAL_ROWS


def test_partition_read_prunes_to_single_sorted_file(table):
    (path,) = table.read(["2024-01-01", "2030-01-01"]).inputFiles()
    assert "/date=2024-01-01/" in path
    assert pq.ParquetFile(path.removeprefix("file://")).read()["name"].to_pylist() == [
        "a",
        "b",
    ]


def test_update_does_not_rewrite_other_partitions(spark, table):
    original_files = table.read(["2024-01-01"]).inputFiles()
    table.update(make_df(spark, SCHEMA, [(day(3), "d")]), replacing=["2024-01-02"])
    assert rows(table.read()) == [*INITIAL_ROWS[:2], (day(3), "d")]
    assert table.read(["2024-01-01"]).inputFiles() == original_files
    assert [folder.rpartition("/")[2] for folder in table.unused_folders()] == [
        "date=2024-01-02"
    ]


def test_compaction_rewrites_only_fragmented_partitions(spark, table):
    table.update(make_df(spark, SCHEMA, [(day(2), "d")]))
    table.compact(max_writes=1)
    assert rows(table.read()) == [*INITIAL_ROWS, (day(2), "d")]
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 2
    assert not any(folder.endswith("2024-01-01") for folder in table.unused_folders())


def test_reader_keeps_snapshot_when_table_is_replaced(spark, table):
    snapshot_df = table.read()
    table.replace(make_df(spark, SCHEMA, []))
    assert (rows(snapshot_df), rows(table.read()), table.read().columns) == (
        INITIAL_ROWS,
        [],
        ["date", "name"],
    )


def test_failed_write_leaves_table_unchanged(spark, table, warehouse):
    failing_df = spark.range(4).selectExpr(
        "DATE '2024-01-01' AS date", "IF(id = 3, raise_error('lost'), 'x') AS name"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert rows(warehouse.table("days", DAILY_LAYOUT).read()) == INITIAL_ROWS


def test_concurrent_write_is_rejected(spark, table, warehouse):
    concurrent_writer = warehouse.table("days", DAILY_LAYOUT)
    table.update(make_df(spark, SCHEMA, [(day(3), "d")]))
    with pytest.raises(FileExistsError):
        concurrent_writer.replace(make_df(spark, SCHEMA, []))


def test_re_adding_dropped_column_does_not_restore_old_values(spark, table):
    table.update(make_df(spark, "date date, size int", [(day(3), 5)]))
    assert rows(table.read(["2024-01-02", "2024-01-03"])) == [
        (day(2), None),
        (day(3), 5),
    ]
    table.update(make_df(spark, SCHEMA, [(day(4), "d")]))
    assert rows(table.read(), "max(name)", "count(name)") == [("d", 1)]


def test_derived_partition_column_is_hidden(spark, warehouse):
    records = [(None, "a"), (day(1), "b"), (day(40), "c")]
    monthly_table = warehouse.table("months", Layout.monthly("date"))
    monthly_table.replace(make_df(spark, SCHEMA, records))
    assert (rows(monthly_table.read()), monthly_table.partitions) == (
        records,
        ["2024-01-01", "2024-02-01", "undated"],
    )


def test_read_raises_on_missing_table(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.table("nothing").read()
