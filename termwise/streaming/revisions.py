"""Merge-on-read tables with one row per key, where each batch writes only the changed rows."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame

from termwise.functions.columns import exprs
from termwise.operators.joins import anti_join
from termwise.operators.rows import deduplicate_by_key, union_by_name
from termwise.operators.spans import (
    collapse_days_unpartitioned,
    deduplicate_days,
    repartition_by_week,
    explode_days,
)
from termwise.sources.tables import MAX_WRITES, Table
from termwise.streaming.writes import by_bucket, read_matching_keys


class MergeOnReadTable:
    """A keyed table that appends upserts and tombstones as revisions, and reads the latest revision per key.

    Keys are unique within a partition's base (first) write, so readers shuffle only the later deltas.
    A partition is compacted into a single write once it has accumulated many. `repartition_fn`
    distributes rows for writing.
    """

    def __init__(
        self,
        table: Table,
        keys: Sequence[str],
        repartition_fn: Callable[[Table, DataFrame], DataFrame] = by_bucket,
    ) -> None:
        self._table = table
        self._keys = keys
        self._arrange = repartition_fn

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Return the current rows, optionally limited to the given partitions."""
        base_df, delta_df = self._table.read_layers(partitions)
        return _filter_live_rows(
            union_by_name(
                [
                    anti_join(base_df, delta_df.select(*self._keys)),
                    self._latest(delta_df),
                ]
            )
        )

    def fetch(self, keys: DataFrame) -> DataFrame | None:
        """Look up current rows by bucket key, reading only the matching buckets. Return None before the first write."""
        return (
            _filter_live_rows(self._latest(read_matching_keys(self._table, keys)))
            if self._table.exists
            else None
        )

    def revise(self, existing_df: DataFrame | None, updated_df: DataFrame) -> None:
        """Replace the rows in `existing_df` with `updated_df`, writing only the inserts, updates and deletes."""
        if existing_df is None:
            self.put(self._arrange(self._table, updated_df))
            return
        row_struct = f"struct({', '.join(updated_df.columns)})"
        old_df = existing_df.selectExpr(*self._keys, f"{row_struct} AS old")
        changes_df = (
            union_by_name(
                [old_df, updated_df.selectExpr(*self._keys, f"{row_struct} AS new")]
            )
            .groupBy(*self._keys)
            .agg(*exprs("max(old) AS old", "max(new) AS new"))
            .where("NOT (old <=> new)")
            .selectExpr("coalesce(new, old) AS changed", "new IS NOT NULL AS _is_live")
        )
        self._append(
            self._arrange(self._table, changes_df.select("changed.*", "_is_live"))
        )

    def merge(self, df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]) -> None:
        """Upsert `df`, using `merge_fn` to reduce the incoming and existing rows to one row per key."""
        existing_df = self.fetch(df.select(*self._keys))
        self.revise(
            existing_df,
            merge_fn(df if existing_df is None else union_by_name([df, existing_df])),
        )

    def put(self, df: DataFrame) -> None:
        """Write rows that are known to be new or changed and are already partitioned for writing."""
        self._append(df.selectExpr("*", "true AS _is_live"))

    def compact(self, max_writes: int = MAX_WRITES) -> None:
        """Rewrite partitions with more than `max_writes` writes, keeping only their current rows."""
        if fragmented_partitions := self._table.scattered(max_writes):
            compacted_df = self.read(fragmented_partitions).selectExpr(
                "*", "true AS _is_live", "0L AS _revision"
            )
            self._table.update(
                self._arrange(self._table, compacted_df),
                replacing=fragmented_partitions,
            )

    def _append(self, changes_df: DataFrame) -> None:
        self._table.update(
            changes_df.selectExpr("*", f"{self._table.version + 1}L AS _revision")
        )
        self.compact()

    def _latest(self, revisions_df: DataFrame) -> DataFrame:
        return deduplicate_by_key(revisions_df, self._keys, ["_revision"])


class DailyMergeOnReadTable(MergeOnReadTable):
    """A date-partitioned merge-on-read table with one row per key and `date`. Daily rows are never shuffled."""

    def __init__(self, table: Table, key: str) -> None:
        super().__init__(table, (key, "date"), self._by_weeks)
        self._key = key

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        requested_partitions = set(
            self._table.partitions if partitions is None else partitions
        )
        revised_partitions = requested_partitions.intersection(
            self._table.scattered(max_writes=1)
        )
        latest_df = deduplicate_days(
            self._table.read_as_written(revised_partitions), self._key, "_revision"
        )
        return _filter_live_rows(
            union_by_name(
                [self._table.read(requested_partitions - revised_partitions), latest_df]
            )
        )

    def _by_weeks(self, _table: Table, daily_df: DataFrame) -> DataFrame:
        return explode_days(
            repartition_by_week(
                collapse_days_unpartitioned(daily_df, self._key), self._key
            )
        ).select(*daily_df.columns)


def _filter_live_rows(revisions_df: DataFrame) -> DataFrame:
    return revisions_df.where("_is_live").drop("_revision", "_is_live")
