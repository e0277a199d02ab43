"""Helpers for cleaning human-annotated document labels and sampling training examples."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def clean_quality_labels(labels: DataFrame) -> DataFrame:
    """Return one `is_good` label per `doc_id`, from rows with a `quality` of 1 or 0.

    Rows with a null ID or any other quality value are dropped, as are documents with conflicting labels.
    """
    return (
        labels.where("doc_id IS NOT NULL AND quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.expr("avg(quality) AS mean"))
        .where("mean IN (0, 1)")
        .selectExpr("doc_id", "mean = 1 AS is_good")
    )


def sample_examples(materialized_df: DataFrame, max_rows: int) -> pa.Table:
    """Collect a hash-based random sample of up to `max_rows` rows, independent of row order and partitioning."""
    row_hash = F.xxhash64(*materialized_df.columns)
    # Prefilter to about twice the sample size so the final sort stays small regardless of the task count.
    fraction = 2 * (max_rows + 50) / max(materialized_df.count(), 1)
    return (
        materialized_df.where(row_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(row_hash)
        .limit(max_rows)
        .toArrow()
    )
