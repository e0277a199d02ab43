"""Distributed top level of a signature tree, for neighbourhoods too large for a single task.

Each block is reduced to the union of its shingle sets, with the minimum and maximum component id
per shingle. Spark then aggregates these signatures by neighbourhood. Only a shingle that occurs in
two components can contribute to an edge between them, which gives an upper bound on a set's overlap
with all other components at once. This separates clusters that are similar but below the threshold
without comparing their blocks pairwise.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwise.llm.corpus import store
from termwise.operators.joins import join_dimension

_BLOCK_KEYS = ("neighbourhood", "block")
_SIGNATURE_SCHEMA = "neighbourhood long, block long, shingle long, component_min long, component_max long"


def with_max_overlap(shingle_sets: DataFrame) -> DataFrame:
    """Replace `shared` with `most_overlap`, an upper bound on a member's overlap outside its `component`.

    `shingle_sets` must also have `neighbourhood` and `block` columns. Other columns are preserved.
    """
    blocks = shingle_sets.groupBy(*_BLOCK_KEYS)
    signatures = store(
        blocks.applyInArrow(_build_block_signature, _SIGNATURE_SCHEMA), "signatures"
    )
    cross_component_shingles = (
        signatures.groupBy("neighbourhood", "shingle")
        .agg(F.expr("min(component_min) < max(component_max) AS is_contested"))
        .where("is_contested")
    )
    block_shingles = join_dimension(
        signatures.select(*_BLOCK_KEYS, "shingle"),
        cross_component_shingles,
        ["neighbourhood", "shingle"],
        "left_semi",
    )
    schema = shingle_sets.selectExpr(
        "* EXCEPT (shared)", "bigint(NULL) AS most_overlap"
    ).schema
    return blocks.cogroup(block_shingles.groupBy(*_BLOCK_KEYS)).applyInArrow(
        _count_cross_component_shingles, schema
    )


def _build_block_signature(block: pa.Table) -> pa.Table:
    row_indices, shingles = _flatten_shingles(block)
    exploded = (
        block.select([*_BLOCK_KEYS, "component"])
        .take(row_indices)
        .append_column("shingle", pa.array(shingles))
    )
    aggregations = [("component", "min"), ("component", "max")]
    return exploded.group_by([*_BLOCK_KEYS, "shingle"], use_threads=False).aggregate(
        aggregations
    )


def _count_cross_component_shingles(block: pa.Table, contested: pa.Table) -> pa.Table:
    row_indices, shingles = _flatten_shingles(block)
    counts = np.bincount(
        row_indices[np.isin(shingles, contested["shingle"].to_numpy())],
        minlength=len(block),
    )
    return block.drop_columns("shared").append_column("most_overlap", pa.array(counts))


def _flatten_shingles(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a block's shingle sets into parallel arrays of row indices and shingles."""
    shingle_sets = [
        np.frombuffer(buffer, np.int64) for buffer in block["shared"].to_pylist()
    ]
    return np.repeat(
        np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
    ), np.concatenate(shingle_sets)
