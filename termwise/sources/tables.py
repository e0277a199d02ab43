"""Versioned Parquet tables with atomic commits.

Overwriting a directory in place exposes partial results to readers and loses the old data if the
job fails. Instead, each write goes to a new directory and is then committed by a small manifest
that lists the directories in that table version:

    <table>/data/write=<id>/[<partition>=<value>/]*.parquet
    <table>/versions/<number>.json

An incomplete write is never committed, so it is never read. Nothing is deleted; a retention job
can remove the paths returned by `Table.unused_folders` once no reader needs them.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import asdict, dataclass, replace
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from termwise.functions.columns import one_of
from termwise.operators.rows import conform_to_schema, union_by_name
from termwise.operators.sizing import group_files_by_name, union_preserving_partitions
from termwise.sources.journal import HadoopFolder, Journal

# A partition is compacted once it spans more than this many writes.
MAX_WRITES = 32

# Zstandard level 1 writes as fast as the default codec and produces much smaller files.
_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}
# Parquet v2 pages delta-encode strings, and larger pages compress better.
_DENSE_PAGE_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.page.row.count.limit": "200000",
    "parquet.compression.codec.zstd.level": "3",
}
_TIMESTAMP_TYPE_KEY = "spark.sql.parquet.outputTimestampType"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_listing_lock = Lock()
# Effectively unlimited: at the limit, Spark sorts the remaining rows by partition only, which can reorder them.
_CONCURRENT_WRITER_CONF = {
    "spark.sql.maxConcurrentOutputFileWriters": str((1 << 31) - 1)
}


@dataclass(frozen=True)
class Layout:
    """A table's physical layout: partitioning, sort order and encoding.

    Attributes:
        partition_by: The partition column. Its values must be low-cardinality, non-null and safe
            to use in directory names, such as dates, months or flags.
        derived_as: SQL expression for a derived partition column, which is hidden from readers.
        cluster_by: The sort columns within each file.
        rarely_repeated: High-cardinality columns for which Parquet dictionary encoding is disabled.
        dense: Whether to optimize encoding for size. Useful when sorted IDs make up much of each file.
    """

    partition_by: str | None = None
    derived_as: str | None = None
    cluster_by: tuple[str, ...] = ()
    rarely_repeated: tuple[str, ...] = ()
    dense: bool = False

    @classmethod
    def monthly(cls, date_expr: str, *cluster_by: str) -> Layout:
        """Partition by the month of a SQL date expression, with a separate partition for null dates."""
        return cls(
            "stored_month",
            f"coalesce(CAST(trunc({date_expr}, 'month') AS string), 'undated')",
            cluster_by,
        )

    @classmethod
    def hashed(cls, key: str, num_buckets: int) -> Layout:
        """Partition by the hash bucket of a key, so that key lookups can prune partitions."""
        return cls(
            f"bucket_of_{num_buckets}", f"pmod(xxhash64({key}), {num_buckets})", (key,)
        )


UNPARTITIONED = Layout()


@dataclass(frozen=True)
class _WriteMetadata:
    """Manifest entry for one write: its active columns with their types, and its active partitions, if any."""

    name: str
    columns: dict[str, str]
    partitions: list[str] | None


class Table:
    """A table snapshot, as of when this object was opened or last committed. Only writers need the layout.

    A table supports one writer at a time: committing on top of a stale version raises
    FileExistsError. Writes do not shuffle, so each task produces one file per table partition in its
    data; repartition first when there are many partitions.

    Each task sorts its rows unless `in_order` is set. With `in_order`, a task keeps all its output
    files open and buffers only their encoded pages. This requires few table partitions per task, with
    the rows of each already sorted by the layout's `cluster_by`.

    Attributes:
        version: The committed version number, or 0 if there is none.
        run_id: The run that committed this version, which lets a restarted job skip completed work.
    """

    def __init__(
        self, spark: SparkSession, path: str, layout: Layout = UNPARTITIONED
    ) -> None:
        self.spark = spark
        self.path = path
        self.layout = layout
        self._versions = Journal(spark, f"{path}/versions")
        self._adopt(*self._versions.last())

    @property
    def exists(self) -> bool:
        """Whether any version has been committed."""
        return self.version > 0

    @property
    def partitions(self) -> list[str]:
        """The sorted values of the non-empty partitions, as strings. Uses metadata only."""
        return sorted(
            {value for write in self._writes for value in write.partitions or ()}
        )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of the rows in `df`."""
        partition_values_df = df.selectExpr(
            f"CAST({self.layout.derived_as or self.layout.partition_by} AS string)"
        )
        return {value for (value,) in partition_values_df.distinct().collect()}

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table, or only the given partitions without listing any other directory."""
        return self._scan(self._writes, partitions)

    def read_as_written(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Like `read`, but each writer task's output is read by one task, for cross-partition aggregations."""
        return union_preserving_partitions(self.read_parts(partitions))

    def read_parts(self, partitions: Collection[str] | None = None) -> list[DataFrame]:
        """Like `read_as_written`, but return one DataFrame per task. Each can be aggregated without a shuffle."""
        return self._parts(self._writes, partitions, as_written=True)

    def read_layers(
        self, partitions: Collection[str] | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Read the table as (base, delta): the rows of each partition's oldest write, and those appended since."""
        base_writes = []
        delta_writes = []
        seen_partitions = set()
        for write in self._writes:
            base_writes.append(
                replace(
                    write, partitions=sorted(set(write.partitions) - seen_partitions)
                )
            )
            delta_writes.append(
                replace(
                    write,
                    partitions=sorted(seen_partitions.intersection(write.partitions)),
                )
            )
            seen_partitions.update(write.partitions)
        return self._scan(base_writes, partitions), self._scan(delta_writes, partitions)

    def query(self) -> str:
        """Return a SQL query that reads exactly this version, for sessions without this library."""

        def build_select(available_columns: Collection[str]) -> str:
            column_exprs = (
                f"`{name}`" if name in available_columns else "NULL"
                for name in self._schema.names
            )
            return "SELECT " + ", ".join(
                f"CAST({column_expr} AS {field.dataType.simpleString()}) AS `{field.name}`"
                for column_expr, field in zip(column_exprs, self._schema, strict=True)
            )

        subqueries = [
            f"{build_select(write.columns)} FROM parquet.`{self.path}/data/{write.name}`"
            + (
                f" WHERE {one_of(f'string({self._partition_by})', write.partitions)}"
                if write.partitions
                else ""
            )
            for write in self._writes
        ]
        return " UNION ALL ".join(subqueries) or f"{build_select(())} WHERE false"

    def replace(
        self, df: DataFrame, *, run_id: int | None = None, in_order: bool = False
    ) -> None:
        """Atomically overwrite the table with `df`."""
        self._publish(df, [], run_id, in_order)

    def update(
        self,
        df: DataFrame,
        *,
        replacing: Collection[str] = (),
        run_id: int | None = None,
        in_order: bool = False,
    ) -> None:
        """Drop the partitions in `replacing` and append `df`, leaving all other files unchanged.

        The table schema evolves to match `df`: added columns read as null in existing files, and
        removed columns are dropped permanently.
        """
        if self.layout.partition_by != self._partition_by:
            raise ValueError(
                f"{self.path} is partitioned by {self._partition_by}; replace it to change that"
            )
        column_names = {*df.columns, self.layout.partition_by}
        dropped_partitions = set(replacing)
        retained_writes = [
            _WriteMetadata(
                write.name,
                {
                    name: dtype
                    for name, dtype in write.columns.items()
                    if name in column_names
                },
                write.partitions
                and [
                    value
                    for value in write.partitions
                    if value not in dropped_partitions
                ],
            )
            for write in self._writes
        ]
        self._publish(df, retained_writes, run_id, in_order)

    def scattered(self, max_writes: int = MAX_WRITES) -> list[str]:
        """Return the partitions that are fragmented across more than `max_writes` writes."""
        write_counts = Counter(
            value for write in self._writes for value in write.partitions or ()
        )
        return [value for value, count in write_counts.items() if count > max_writes]

    def compact(self, max_writes: int = MAX_WRITES) -> None:
        """Rewrite fragmented partitions to merge small files, without changing any rows."""
        if fragmented_partitions := self.scattered(max_writes):
            self.update(
                self.read(fragmented_partitions),
                replacing=fragmented_partitions,
                run_id=self.run_id,
            )

    def unused_folders(self) -> list[str]:
        """Return the directories this version does not reference: replaced data and uncommitted writes."""
        writes_by_name = {write.name: write for write in self._writes}
        unused_paths = []
        for name in HadoopFolder(self.spark, f"{self.path}/data").names():
            write_path = f"{self.path}/data/{name}"
            if name not in writes_by_name:
                unused_paths.append(write_path)
            elif self._partition_by:
                partition_paths = {
                    f"{write_path}/{child}"
                    for child in HadoopFolder(self.spark, write_path).names()
                }
                unused_paths += sorted(
                    partition_paths.difference(self._folders(writes_by_name[name]))
                )
        return unused_paths

    def write_files(self, df: DataFrame, write_path: str) -> None:
        """Write a DataFrame that is already prepared for the layout to an uncommitted directory."""
        dictionary_options = {
            f"parquet.enable.dictionary#{name}": False
            for name in self.layout.rarely_repeated
        }
        encoding_options = (
            _COMPRESSION_OPTIONS | _DENSE_PAGE_OPTIONS
            if self.layout.dense
            else _COMPRESSION_OPTIONS
        )
        with (
            _use_int64_timestamps(df.sparkSession)
            if self.layout.dense
            else nullcontext()
        ):
            df.write.options(**encoding_options, **dictionary_options).parquet(
                write_path, partitionBy=self.layout.partition_by
            )

    def _scan(
        self, writes: list[_WriteMetadata], partitions: Collection[str] | None
    ) -> DataFrame:
        return union_by_name(self._parts(writes, partitions, as_written=False))

    def _parts(
        self,
        writes: list[_WriteMetadata],
        partitions: Collection[str] | None,
        *,
        as_written: bool,
    ) -> list[DataFrame]:
        if not self.exists:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        paths_by_schema = defaultdict(list)
        for write in writes:
            schema_ddl = ", ".join(
                f"`{name}` {dtype}" for name, dtype in write.columns.items()
            )
            paths_by_schema[schema_ddl] += self._folders(write, partitions)
        with _limit_listing_parallelism(self.spark):
            scans = [
                self.spark.read.load(
                    paths,
                    "parquet",
                    f"{schema_ddl}, write string",
                    basePath=f"{self.path}/data",
                )
                for schema_ddl, paths in paths_by_schema.items()
                if paths
            ]
        if as_written:
            scans = [task_df for scan in scans for task_df in group_files_by_name(scan)]
        return [
            conform_to_schema(scan, self._schema, fill_missing=True)
            for scan in scans or [self.spark.range(0)]
        ]

    def _publish(
        self,
        df: DataFrame,
        retained_writes: list[_WriteMetadata],
        run_id: int | None,
        in_order: bool,
    ) -> None:
        write_name = f"write={uuid4().hex}"
        write_path = f"{self.path}/data/{write_name}"
        prepared_df = self._arrange(df, in_order)
        self.write_files(prepared_df, write_path)
        partitions = None
        if self.layout.partition_by:
            partitions = [
                child.partition("=")[2]
                for child in HadoopFolder(self.spark, write_path).names()
            ]
        writes = [
            *retained_writes,
            _WriteMetadata(write_name, dict(prepared_df.dtypes), partitions),
        ]
        manifest = {
            "run_id": run_id,
            "partition_by": self.layout.partition_by,
            "schema": json.loads(df.schema.json()),
            "writes": [asdict(write) for write in writes if write.partitions != []],
        }
        self._versions.add(self.version + 1, manifest)
        self._adopt(self.version + 1, manifest)

    def _arrange(self, df: DataFrame, in_order: bool) -> DataFrame:
        partition_column = self.layout.partition_by
        sort_columns = [name for name in self.layout.cluster_by if name in df.columns]
        if self.layout.derived_as:
            df = df.selectExpr("*", f"{self.layout.derived_as} AS {partition_column}")
        if in_order:
            return _with_session_conf(df, _CONCURRENT_WRITER_CONF)
        if partition_column:
            sort_columns.insert(0, partition_column)
        return df.sortWithinPartitions(*sort_columns) if sort_columns else df

    def _adopt(self, version: int, manifest: dict | None) -> None:
        self.version = version
        self.run_id = manifest["run_id"] if manifest else None
        self._partition_by = (
            manifest["partition_by"] if manifest else self.layout.partition_by
        )
        self._schema = StructType.fromJson(manifest["schema"]) if manifest else None
        self._writes = (
            [_WriteMetadata(**write) for write in manifest["writes"]]
            if manifest
            else []
        )

    def _folders(
        self, write: _WriteMetadata, partitions: Collection[str] | None = None
    ) -> list[str]:
        write_path = f"{self.path}/data/{write.name}"
        if write.partitions is None:
            return [write_path]
        values = (
            write.partitions
            if partitions is None
            else sorted(set(write.partitions).intersection(partitions))
        )
        return [f"{write_path}/{self._partition_by}={value}" for value in values]


def _with_session_conf(df: DataFrame, conf_overrides: dict[str, str]) -> DataFrame:
    """Bind `df` to a copy of its session, so that the config overrides do not affect concurrent jobs."""
    spark = df.sparkSession
    view_name = f"rows_{uuid4().hex}"
    isolated_session = spark.newSession()
    for setting, value in (
        spark.conf.getAll | conf_overrides
    ).items() - isolated_session.conf.getAll.items():
        isolated_session.conf.set(setting, value)
    df.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


@contextmanager
def _limit_listing_parallelism(spark: SparkSession) -> Iterator[None]:
    """Cap the number of file listing tasks.

    Spark uses one task per directory, which takes longer than reading a year of small daily partitions.
    """
    with _listing_lock, _temporary_conf_default(
        spark, _LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism
    ):
        yield


def _use_int64_timestamps(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily default to INT64 Parquet timestamps.

    Spark's default, INT96, does not support delta encoding and cannot be changed with a writer option.
    """
    return _temporary_conf_default(spark, _TIMESTAMP_TYPE_KEY, "TIMESTAMP_MICROS")


@contextmanager
def _temporary_conf_default(
    spark: SparkSession, setting: str, value: str | int
) -> Iterator[None]:
    """Temporarily set a Spark config value, unless the session already sets it."""
    if spark.conf.get(setting, None) is not None:
        yield
        return
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.unset(setting)
