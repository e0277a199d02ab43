"""Detection and handling of hot keys, which have too many rows for one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwise.functions.columns import one_of
from termwise.operators.sizing import repartition_by_keys, fits_broadcast

# Any key outside the ten thousand most frequent holds less than 0.01% of the rows.
MAX_HOT_KEYS = 10_000
# Maximum number of rows per key to process with a plain window function.
ROWS_PER_WINDOW = 100_000

NO_HOT_KEYS = "false"

# Caps the number of partial counts that each task shuffles during the initial check for hot keys.
_NUM_HASH_BUCKETS = 1 << 14


def key_hash(keys: Sequence[str]) -> str:
    """Return SQL for the hash that identifies a key. Collisions are harmless: colliding keys are just handled alike."""
    return f"xxhash64({', '.join(keys)})"


def find_frequent_keys(
    rows: DataFrame, keys: Sequence[str], threshold: int
) -> DataFrame:
    """Return the `key_hash` and `count` of keys with more than `threshold` rows, limited to the top `MAX_HOT_KEYS`."""
    counts = rows.groupBy(F.expr(f"{key_hash(keys)} AS key_hash")).count()
    return (
        counts.where(f"count > {threshold}")
        .orderBy(F.desc("count"), "key_hash")
        .limit(MAX_HOT_KEYS)
    )


def build_hot_key_condition(rows: DataFrame, keys: Sequence[str]) -> str:
    """Count the rows per key and return a SQL condition that matches keys too large for a plain window.

    Hash buckets are counted first. Individual keys are counted only in buckets large enough to contain a hot key.
    """
    bucket_sql = f"int(pmod({key_hash(keys)}, {_NUM_HASH_BUCKETS}))"
    large_buckets = (
        rows.groupBy(F.expr(bucket_sql))
        .count()
        .where(f"count > {ROWS_PER_WINDOW}")
        .collect()
    )
    if not large_buckets:
        return NO_HOT_KEYS
    candidates = rows.where(
        one_of(bucket_sql, [bucket_id for bucket_id, _ in large_buckets])
    )
    return one_of(
        key_hash(keys),
        [
            row.key_hash
            for row in find_frequent_keys(candidates, keys, ROWS_PER_WINDOW).collect()
        ],
    )


def reduce_by_key(
    rows: DataFrame, key: str, aggregate_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `aggregate_fn`, which groups by `key` and other columns, so that each key's results are in one partition.

    Later aggregations by the key can then combine rows before their shuffle. Hot keys stay spread across
    partitions, and the partitioning of small inputs is left to Spark.
    """
    if fits_broadcast(rows):
        return aggregate_fn(rows)
    hot_condition = build_hot_key_condition(rows, [key])
    if hot_condition == NO_HOT_KEYS:
        return aggregate_fn(repartition_by_keys(rows, key))
    return aggregate_fn(
        repartition_by_keys(rows.where(f"NOT ({hot_condition})"), key)
    ).unionByName(aggregate_fn(rows.where(hot_condition)))
