"""Incremental read and write helpers that minimize how much of a table each batch scans or rewrites."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwise.functions.columns import one_of
from termwise.operators.joins import prefilter_by_keys, semi_join
from termwise.operators.rows import union_by_name
from termwise.operators.sizing import rebalance_by_group
from termwise.sources.tables import Table


def collect_distinct_dates(rows: DataFrame, date_column: str) -> list[date]:
    """Collect a column's distinct dates to the driver. The result is small: at most one value per calendar day."""
    return [day for (day,) in rows.select(date_column).distinct().collect()]


def read_days(table: Table, date_column: str, dates: Collection[date]) -> DataFrame:
    """Read the given dates from a table partitioned by the month of `date_column`."""
    month_partitions = {str(day.replace(day=1)) for day in dates}
    return table.read(month_partitions).where(one_of(date_column, dates))


def append(table: Table, rows: DataFrame) -> None:
    """Append rows and compact if needed. Not idempotent, so readers must tolerate duplicates from replayed batches."""
    table.update(rows)
    table.compact()


def append_new_rows(
    table: Table,
    rows: DataFrame,
    date_column: str,
    dates: Collection[date] | None = None,
) -> None:
    """Append the distinct rows not already in the table, reading only existing rows for the batch's `dates`."""
    if not table.exists:
        table.replace(rows.distinct())
        return
    append(
        table,
        filter_new_rows(
            rows,
            read_days(
                table,
                date_column,
                collect_distinct_dates(rows, date_column) if dates is None else dates,
            ),
        ),
    )


def filter_new_rows(rows: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct rows that are not in `existing_df`."""
    # Unlike an anti-join, this needs only one shuffle, and partial aggregation collapses duplicates before it.
    combined_df = union_by_name(
        [rows, prefilter_by_keys(existing_df, rows).withColumn("_stored", F.lit(True))]
    )
    match_counts_df = combined_df.groupBy(*rows.columns).agg(
        F.count("_stored").alias("_stored")
    )
    return match_counts_df.where("_stored = 0").drop("_stored")


def read_matching_keys(table: Table, rows: DataFrame) -> DataFrame:
    """Return the rows of a hash-partitioned table whose key appears in `rows`, reading only the matching buckets."""
    if not table.exists:
        return rows.limit(0)
    return semi_join(
        table.read(table.partitions_of(rows)), rows.select(*table.layout.cluster_by)
    )


def by_bucket(table: Table, rows: DataFrame) -> DataFrame:
    """Repartition rows by the table's hash bucket to limit the number of files per bucket."""
    return rebalance_by_group(rows, table.layout.derived_as)
