"""NumPy and Arrow kernels that the graph and Markov operators run on executors.

Each function processes a bounded chunk of data. Spark partitions the input and merges the results.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle these functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_CHUNK = 2_000_000


def local_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node in its connected component, within each chunk of edges."""
    for edges in _iter_chunks(batches):
        nodes, endpoint_indices = _index_nodes(edges)
        rank = np.empty(len(nodes), np.int64)
        rank[endpoint_indices] = _concat_endpoints(edges, "_rank").to_numpy()
        rank_order = np.argsort(rank)
        a, b = np.split(np.argsort(rank_order)[endpoint_indices], 2)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        leaders = rank_order[root]
        yield pa.record_batch(
            {
                "node": nodes.take(rank_order),
                "rank": rank[leaders],
                "leader": nodes.take(leaders),
            }
        )


def eliminate_tile(key: tuple[pa.Scalar, ...], entries: pa.Table) -> pa.Table:
    """Update one tile for a single step of blocked Gauss-Jordan inversion.

    `key` is the tile's (row block, column block, pivot block). `entries` holds the matrix entries of the
    tile, the pivot tile, and the tiles at (row block, pivot block) and (pivot block, column block).
    """
    row_block, column_block, pivot_block = (part.as_py() for part in key)
    states, endpoint_indices = _index_nodes(entries)
    block_ids = np.empty(len(states), np.int64)
    block_ids[endpoint_indices] = _concat_endpoints(entries, "_block").to_numpy()
    matrix = np.zeros((len(states), len(states)))
    np.add.at(matrix, tuple(np.split(endpoint_indices, 2)), entries["value"].to_numpy())

    rows, columns, pivots = (
        np.flatnonzero(block_ids == block_id)
        for block_id in (row_block, column_block, pivot_block)
    )
    tile = _invert_matrix(matrix[np.ix_(pivots, pivots)])
    if row_block != pivot_block:
        tile = -matrix[np.ix_(rows, pivots)] @ tile
    if column_block != pivot_block:
        tile = tile @ matrix[np.ix_(pivots, columns)]
    if pivot_block not in (row_block, column_block):
        tile += matrix[np.ix_(rows, columns)]
    row, column = np.nonzero(tile)
    return pa.table(
        {
            "a": states.take(rows[row]),
            "b": states.take(columns[column]),
            "value": tile[row, column],
        }
    )


def _invert_matrix(matrix: np.ndarray) -> np.ndarray:
    """Invert a matrix, with exact zeros wherever no path of nonzero entries leads from the row to the column."""
    reachable = (matrix != 0).astype(float)
    for _ in range(len(matrix).bit_length()):
        reachable = np.sign(reachable @ reachable)
    return np.linalg.inv(matrix) * reachable


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count >= EDGES_PER_CHUNK:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def _concat_endpoints(edges: pa.Table, suffix: str = "") -> pa.Array:
    """Return the values for every edge's `a` endpoint, followed by those for its `b` endpoint."""
    return pa.concat_arrays([*edges[f"a{suffix}"].chunks, *edges[f"b{suffix}"].chunks])


def _index_nodes(edges: pa.Table) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct nodes and each endpoint's index into them, in `_concat_endpoints` order."""
    encoded = _concat_endpoints(edges).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()
