"""MERGE (upsert) semantics for tables stored as plain files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwise.operators.rows import conform_to_schema
from termwise.operators.sizing import fits_broadcast
from termwise.operators.spans import from_day_bitmaps, to_day_bitmaps
from termwise.sources.scratch import materialize


def merge_spans(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert `source` spans into `target` spans, matching on the keys and the day.

    A source day replaces the matching target day, or is inserted if there is none. Nothing is deleted
    and, as in SQL, null keys never match. The result has the source schema: new columns are null on
    retained target rows, and columns missing from the source are dropped.
    """
    if not fits_broadcast(source):
        # The source is read twice, so materialize it to avoid repeating its shuffles.
        source = materialize(source, "spans", compression="zstd")
    source_coverage = (
        to_day_bitmaps(source)
        .groupBy(*keys, "block")
        .agg(F.expr("bit_or(days) AS covered"))
    )
    joined = to_day_bitmaps(target).join(source_coverage, [*keys, "block"], "left")
    unmatched_target = from_day_bitmaps(
        joined.withColumn("days", F.expr("days & ~coalesce(covered, 0)"))
    )
    return conform_to_schema(
        unmatched_target, source.schema, fill_missing=True
    ).unionByName(source)
