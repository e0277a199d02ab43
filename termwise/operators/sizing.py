"""Broadcast and partitioning strategies based on the size of the input files."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwise.operators.rows import conform_to_schema, union_by_name

# Adaptive query execution sizes a stage by its shuffle bytes, so it gives small inputs too few tasks when
# each row is about to be exploded. Up to this size, the task count is set explicitly instead.
SMALL_INPUT_BYTES = 128 << 20
_BYTES_PER_TASK = 3 << 20
# With Spark's default advisory partition size this gives two million rows, which fit in memory even when sorting.
_ADVISED_BYTES_PER_ROW = 32
# Each task's files have their own footers and dictionaries, so only a few tasks per core may get fewer rows than this.
_MIN_ROWS_PER_TASK = 1 << 20
_SMALL_TASKS_PER_CORE = 4


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of a DataFrame's inputs from its query plan, without executing it.

    An input of unknown size is treated as very large.
    """
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the total size of a DataFrame's inputs is within the session's broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_input_bytes(rows) <= threshold


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows by `keys`. Use only when the row count per key is bounded."""
    num_tasks = _task_count_if_small(rows)
    return rows.repartition(num_tasks, *keys) if num_tasks else rows.repartition(*keys)


def rebalance_by_group(rows: DataFrame, group_sql: str) -> DataFrame:
    """Rebalance rows for writing by the group ID `group_sql`. Large groups are split; small ones share a task."""
    with_group_id = rows.selectExpr("*", f"int({group_sql}) AS _group")
    num_tasks = _task_count_if_small(rows)
    rebalanced = (
        with_group_id.repartitionById(num_tasks, F.col("_group"))
        if num_tasks
        else with_group_id.hint("rebalance", "_group")
    )
    return rebalanced.drop("_group")


def repartition_by_weight(
    rows: DataFrame, group_column: str, key: str, weight_sql: str
) -> DataFrame:
    """Repartition rows that will each explode into `weight_sql` rows, filling every task to its target row count.

    The groups, which must be few, get consecutive offset ranges that are split evenly across tasks. A small
    group is padded to half the target, so no task gets more than three groups. When a group spans several
    tasks, each key's rows stay together. `rows` is read twice, so it should be materialized.
    """
    spark = rows.sparkSession
    group_sizes = sorted(
        rows.groupBy(group_column).agg(F.expr(f"sum({weight_sql})")).collect()
    )
    if not group_sizes:
        return rows.repartition(1)
    rows_per_task = _target_rows_per_task(spark, sum(size for _, size in group_sizes))
    group_sizes = [
        (value, max(size, rows_per_task // 2)) for value, size in group_sizes
    ]
    *offsets, total = accumulate((size for _, size in group_sizes), initial=0)
    num_tasks = _core_aligned_task_count(spark, total, rows_per_task)
    group_ranges = [
        (value, offset, size)
        for (value, size), offset in zip(group_sizes, offsets, strict=True)
    ]
    with_ranges = rows.join(
        F.broadcast(
            spark.sql(
                f"VALUES {str(group_ranges)[1:-1]} AS places({group_column}, _start, _size)"
            )
        ),
        group_column,
    )
    partition_id = F.expr(
        f"int((_start + pmod(xxhash64({key}), _size)) * {num_tasks} DIV {total})"
    )
    return with_ranges.repartitionById(num_tasks, partition_id).select(*rows.columns)


def group_files_by_name(scan: DataFrame) -> list[DataFrame]:
    """Split a scan so that one task reads all files with the same name, which one task wrote to several directories.

    Spark assigns files to tasks by size, which separates rows that partial aggregation could combine before the shuffle.
    Returns one DataFrame per task, each of which can be aggregated without a shuffle. A small scan is not split.
    """
    file_names = (
        []
        if fits_broadcast(scan)
        else sorted(path.rpartition("/")[2] for path in scan.inputFiles())
    )
    if not file_names:
        return [scan]
    spark = scan.sparkSession
    file_name = F.col("_metadata.file_name")
    bytes_per_task = 2 * _get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes")
    num_tasks = _core_aligned_task_count(
        spark, estimate_input_bytes(scan), bytes_per_task
    )
    boundaries = sorted(
        {
            file_names[len(file_names) * task_index // num_tasks]
            for task_index in range(num_tasks)
        }
    )
    range_filters = [
        *(
            (file_name >= low) & (file_name < high)
            for low, high in pairwise(boundaries)
        ),
        file_name >= boundaries[-1],
    ]
    return [scan.where(range_filter).coalesce(1) for range_filter in range_filters]


def union_preserving_partitions(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, keeping their partitions separate."""
    if len(dfs) == 1:
        return dfs[0]
    # Prepend an empty DataFrame; otherwise Spark would run a union of single-partition inputs as one task.
    return union_by_name(
        [
            conform_to_schema(
                dfs[0].sparkSession.range(0), dfs[0].schema, fill_missing=True
            ),
            *dfs,
        ]
    )


def _task_count_if_small(rows: DataFrame) -> int | None:
    size = estimate_input_bytes(rows)
    return (
        None
        if size > SMALL_INPUT_BYTES
        else _core_aligned_task_count(rows.sparkSession, size, _BYTES_PER_TASK)
    )


def _target_rows_per_task(spark: SparkSession, total: int) -> int:
    """Return the rows per write task for `total` rows: the advisory size, raised if it would create many small files."""
    advisory_rows = (
        _get_conf_bytes(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes")
        // _ADVISED_BYTES_PER_ROW
    )
    max_small_tasks = _SMALL_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    return max(advisory_rows, min(_MIN_ROWS_PER_TASK, 1 + total // max_small_tasks))


def _core_aligned_task_count(spark: SparkSession, size: int, per_task: int) -> int:
    """Return a task count that is a multiple of the core count, so that no cores are idle during the last wave."""
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores * (1 + size // (num_cores * per_task))


def _get_conf_bytes(spark: SparkSession, setting: str) -> int:
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get(setting)
    )
