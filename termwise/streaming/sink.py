"""Base classes for streaming sinks, handling landing directory ingestion and checkpointing."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termwise.models.derived import Models
from termwise.operators.rows import union_by_name
from termwise.settings import Settings
from termwise.sources.feeds import SCHEMAS, Feeds
from termwise.sources.tables import Layout, Table
from termwise.sources.warehouse import Warehouse
from termwise.streaming.revisions import MergeOnReadTable

NUM_BUCKETS = 8


class Sink(ABC):
    """A table that is updated incrementally from micro-batches of raw rows.

    The result is independent of row order and batch boundaries, and applying a batch is idempotent.
    Combined with Spark's checkpointing, this gives exactly-once semantics.

    `buckets` is the number of hash buckets for tables that are looked up by key. Choose it so that
    each bucket holds at most a few gigabytes; it cannot be changed once the table exists.
    """

    name: ClassVar[str]
    reads: ClassVar[tuple[str, ...]]

    def __init__(
        self, warehouse: Warehouse, settings: Settings, buckets: int = NUM_BUCKETS
    ) -> None:
        self.warehouse = warehouse
        self.settings = settings
        self.buckets = buckets
        self.table = warehouse.table(self.name, self.layout)

    @property
    @abstractmethod
    def layout(self) -> Layout:
        """The physical layout of the output table."""

    @abstractmethod
    def apply(self, batch: Models) -> None:
        """Process one micro-batch, given as models built from only that batch's rows."""

    def read(self) -> DataFrame:
        """Read the output table."""
        return self.table.read()

    def watch(
        self, landing_dir: str, *, every: str | None = None, **options: str | int
    ) -> StreamingQuery:
        """Start a streaming query over the Parquet files that arrive under `<landing_dir>/<feed>/`.

        `options` are passed to Spark's file source, for example `maxBytesPerTrigger`.
        """
        streams = {
            feed: self.warehouse.spark.readStream.schema(SCHEMAS[feed])
            .options(recursiveFileLookup=True, **options)
            .parquet(f"{landing_dir}/{feed}")
            for feed in self.reads
        }
        return self.start(streams, every=every)

    def start(
        self, streams: Mapping[str, DataFrame], *, every: str | None = None
    ) -> StreamingQuery:
        """Start a query over one raw streaming DataFrame per feed, resuming from the last checkpoint.

        If `every` is set to a trigger interval, such as "5 minutes", the query keeps running. Otherwise
        it stops after processing all available data. All feeds share one query, each with its own
        offsets, so the table has a single writer.
        """

        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            feeds = Feeds(
                lambda feed: _select_feed_rows(batch_df, feed, streams[feed].columns)
            )
            batch_df.persist()
            try:
                self.apply(Models(feeds, self.settings))
            finally:
                batch_df.unpersist()

        return (
            union_by_name(_tag_with_feed(streams[feed], feed) for feed in self.reads)
            .writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.warehouse.root}/progress/{self.name}")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .start()
        )


class KeyedSink(Sink):
    """A sink that is unique on `keys` and writes only the rows changed by each batch."""

    keys: ClassVar[tuple[str, ...]]

    @property
    def layout(self) -> Layout:
        return Layout.hashed(self.keys[0], self.buckets)

    @property
    def rows(self) -> MergeOnReadTable:
        """The output table, wrapped for key lookups and upserts."""
        return MergeOnReadTable(self.table, self.keys)

    def read(self) -> DataFrame:
        return self.rows.read()

    def memory(self, suffix: str, key: str) -> Table:
        """Open a state table of previously processed rows, bucketed for lookups by `key`."""
        return self.warehouse.table(
            f"{self.name}_{suffix}", Layout.hashed(key, self.buckets)
        )


def _tag_with_feed(df: DataFrame, feed: str) -> DataFrame:
    """Namespace a feed's columns and add a `_feed` tag so that it can be unioned with other feeds.

    Columns stay flat because Spark's cache compresses plain columns but not structs.
    """
    return df.toDF(
        *(f"{feed}__{index}" for index in range(len(df.columns)))
    ).withColumn("_feed", F.lit(feed))


def _select_feed_rows(tagged_df: DataFrame, feed: str, columns: list[str]) -> DataFrame:
    feed_columns = (
        F.col(f"{feed}__{index}").alias(name) for index, name in enumerate(columns)
    )
    return tagged_df.where(F.col("_feed") == feed).select(*feed_columns)
