"""Helpers for reading corpus tables and materializing intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwise.operators.sizing import estimate_input_bytes
from termwise.sources.scratch import materialize

# SQL for a document's composite key. It is never null and distinguishes different texts with the same id.
DOCUMENT_KEY = (
    "named_struct('doc_id', bigint(doc_id), 'text_hash', xxhash64(coalesce(text, '')))"
)

_MIN_BYTES_PER_SCAN_TASK = 4 << 20
# About a million 64-bit words. Selective up to roughly ten million keys; far more saturate it, but results stay correct.
_BITMAP_BITS = 1 << 26
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_texts(docs: DataFrame, *, spread: bool = True) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string.

    If `spread` is true, input too small to occupy all cores is repartitioned across them.
    """
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "coalesce(text, '') AS text")
    cores = docs.sparkSession.sparkContext.defaultParallelism
    return (
        texts.repartition(cores)
        if spread and estimate_input_bytes(docs) < cores * _MIN_BYTES_PER_SCAN_TASK
        else texts
    )


def split_by_key_bitmap(
    rows: DataFrame, lookup_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose `key` may be in the materialized `lookup_df` and those whose key is not.

    A fixed-size broadcast bitmap acts as a Bloom filter, so only the possible matches need a shuffle.
    """
    bit_index = f"pmod(hash({key}), {_BITMAP_BITS})"
    word_index = f"{bit_index} DIV 64"
    bit_mask = f"shiftleft(1L, {bit_index} % 64)"
    bitmap = F.broadcast(
        lookup_df.groupBy(F.expr(f"{word_index} AS word")).agg(
            F.expr(f"bit_or({bit_mask}) AS bits")
        )
    )
    is_set = F.expr(f"word = {word_index} AND bits & {bit_mask} != 0")
    return rows.join(bitmap, is_set, "left_semi"), rows.join(
        bitmap, is_set, "left_anti"
    )


def store(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame by writing it to the shared scratch directory and reading it back.

    The upstream shuffle files are not needed again, so immediate cleanup is enabled for the write.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
