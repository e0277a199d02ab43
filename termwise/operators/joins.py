"""Skew-tolerant joins and join prefilters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwise.operators.sizing import fits_broadcast
from termwise.operators.skew import NO_HOT_KEYS, find_frequent_keys, key_hash

# Fact rows per salt value for a key. This also bounds the replication of its dimension row.
ROWS_PER_SALT = 1_000
# Caps the bitmap at about one million 64-bit words, regardless of key count.
_BITMAP_BITS = 1 << 26


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: str | None = None,
) -> DataFrame:
    """Join a fact table to a dimension that has at most one row per join key.

    The dimension is broadcast if its inputs are small. Otherwise the most frequent fact keys,
    including null, are salted across several tasks, and their dimension rows are replicated for each
    salt. Spark's built-in skew join handling does not apply when either side comes directly from an
    aggregation, or when the join is followed by an aggregation on the same key.

    `how` is "inner", "left", "left_semi" or "left_anti". Null keys never match. `hot` is a condition
    from `skew.build_hot_key_condition`; if omitted, key frequencies are counted in an extra pass over the facts.
    """
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), list(keys), how)
    if hot == NO_HOT_KEYS:
        return facts.join(dimension, list(keys), how)

    max_salts = 4 * int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        if hot:
            with_salt_counts = df.selectExpr(
                "*", f"IF({hot}, {max_salts}, 1) AS _salts"
            )
        else:
            salt_counts = find_frequent_keys(facts, keys, ROWS_PER_SALT).selectExpr(
                "key_hash AS _key_hash",
                f"least(ceil(count / {ROWS_PER_SALT}), {max_salts}) AS _salts",
            )
            hashed = df.selectExpr("*", f"{key_hash(keys)} AS _key_hash")
            with_salt_counts = hashed.join(
                F.broadcast(salt_counts), "_key_hash", "left"
            )
        return with_salt_counts.selectExpr(*df.columns, f"{salt_expr} AS _salt")

    # Hash only one narrow column so that Spark can prune the others. The partition id spreads exact
    # duplicates and, unlike a random number, is stable across task retries.
    narrow_columns = [
        name
        for name, dtype in facts.dtypes
        if name not in keys and dtype in ("bigint", "timestamp")
    ]
    salted_facts = add_salt(
        facts,
        f"pmod({key_hash([*narrow_columns[:1], 'spark_partition_id()'])}, coalesce(_salts, 1))",
    )
    replicated_dimension = add_salt(
        dimension, "explode(sequence(0, coalesce(_salts, 1) - 1))"
    )
    return salted_facts.join(replicated_dimension, [*keys, "_salt"], how).drop("_salt")


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose key is in `keys`, a DataFrame of key columns only. Matching is null-safe."""
    return _filter_by_keys(rows, keys, "left_semi")


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose key is not in `keys`, a DataFrame of key columns only. Matching is null-safe."""
    return _filter_by_keys(rows, keys, "left_anti")


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter a large DataFrame by a small set of join `keys` without a shuffle. Never drops a matching row."""
    if fits_broadcast(rows) or not fits_broadcast(keys):
        return rows
    hash_expr = key_hash(keys.columns)
    return rows.join(
        F.broadcast(keys.selectExpr(f"{hash_expr} AS _wanted")),
        F.expr(f"{hash_expr} = _wanted"),
        "left_semi",
    )


def prefilter_by_bitmap(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter like `prefilter_by_keys`, using a bitmap of key hashes to support any number of `keys`.

    Matching rows are never dropped. The false positive rate grows with the number of keys.
    """
    bit_position = f"pmod({key_hash(keys.columns)}, {_BITMAP_BITS})"
    word = f"{bit_position} DIV 64"
    bit = f"int({bit_position} % 64)"
    bitmap = keys.groupBy(F.expr(f"{word} AS _word")).agg(
        F.expr(f"bit_or(shiftleft(1L, {bit})) AS _bits")
    )
    return rows.join(
        F.broadcast(bitmap),
        F.expr(f"{word} = _word AND bit_get(_bits, {bit}) = 1"),
        "left_semi",
    )


def _filter_by_keys(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    key_struct = f"struct({', '.join(keys.columns)}) AS _key"
    distinct_keys = keys.distinct().selectExpr(key_struct)
    if fits_broadcast(keys):
        distinct_keys = F.broadcast(distinct_keys)
    return (
        rows.selectExpr("*", key_struct).join(distinct_keys, "_key", how).drop("_key")
    )
