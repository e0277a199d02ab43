"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A path that nothing uses yet, inside the folder named by `spark.checkpoint.dir`."""
    return f"{_shared_root(spark).rstrip('/')}/{label}-{uuid4().hex}"


def materialize(rows: DataFrame, label: str, **options: str) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back.

    This truncates the lineage of an iterative job, survives executor loss, and gives downstream joins
    accurate size statistics. `options` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="termwise-"))
    return sc.getCheckpointDir()
