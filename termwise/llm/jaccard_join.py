"""Exact Jaccard similarity self-join on word shingles, using signature trees.

Documents with identical shingle sets are collapsed to one representative, the one with the lowest id.
Representatives that share a rare shingle form a neighbourhood, and every matching pair occurs
together in at least one. Each neighbourhood is self-joined using a signature tree. Neighbourhoods too
large for a single task are split into blocks, and each task processes a tile of one or two blocks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwise.functions.columns import exprs
from termwise.llm.block_signatures import with_max_overlap
from termwise.llm.corpus import split_by_key_bitmap, store
from termwise.llm.shards import SHARD_BYTES
from termwise.llm.shingles import build_shingle_profiles
from termwise.llm.signature_tree import SignatureTree
from termwise.operators.graph import connected_components
from termwise.operators.joins import join_dimension

# Each set counts as at least this many shingles when sizing blocks, which also bounds the sets per block.
_MIN_WEIGHT = 256
_EDGE_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64(), "similarity": pa.float64()})


@dataclass(frozen=True)
class JoinOptions:
    """Join settings. Documents match if their `shingle_words`-word shingle sets are at least `percent` percent similar.

    `shard_bytes` is the amount of text shingled at once, and `block_shingles` is the target number of
    shingles per block. Both bound task memory and do not affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    shard_bytes: int = SHARD_BYTES
    block_shingles: int = 500_000


class JaccardJoin:
    """Finds near-duplicate document pairs and clusters.

    Words are split on ASCII whitespace and compared ignoring ASCII case. A text shorter than one
    shingle becomes a single shingle. Null or blank texts have no shingles and never match, and rows
    with a null id never match either. Long texts are not truncated. The threshold is inclusive.
    Duplicate rows each get a result row. Different texts with the same id keep separate rows but may
    share edges. Empty input produces empty output.
    """

    def __init__(self, docs: DataFrame, options: JoinOptions = JoinOptions()) -> None:
        self._options = options
        self._profiles = build_shingle_profiles(
            docs, options.shingle_words, options.percent, options.shard_bytes
        )
        self._sets = self._profiles.where("rarest IS NOT NULL").withColumnRenamed(
            "doc_id", "node"
        )
        self._representatives = store(
            self._sets.groupBy("digest").agg(F.expr("min(node) AS node")),
            "representatives",
        )
        self._members = self._neighbourhoods()

    def membership(self) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and the `representative_id` of its shingle set."""
        return self._per_document(self._representatives, "representative_id")

    def links(self) -> DataFrame:
        """Return all edges between matching representatives, as ids `a` < `b` and their `similarity`.

        The edge count is quadratic in the size of a near-duplicate cluster. `groups` avoids enumerating them.
        """
        blocks = self._in_blocks(
            self._members.selectExpr(
                "*", "node AS component", "NOT leads AS is_settled"
            )
        )
        return (
            self._compare(_replicate_to_block_pairs(blocks), spanning=False)
            .where("a != b")
            .distinct()
        )

    def groups(self) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `component_id`, the lowest id in its connected component.

        Large neighbourhoods are first hash-partitioned into blocks in two independent ways, and each block
        is self-joined. This connects almost all of a near-duplicate cluster. Cross-block comparisons are
        then needed only for the remaining members that have enough overlap with another component.
        """
        initial_members = self._members.selectExpr(
            "*", "node AS component", "false AS is_settled"
        )
        blocks = store(self._in_blocks(initial_members), "blocks")
        tile_keys = "array(array(block), array(n_blocks + pmod(xxhash64(neighbourhood, node), n_blocks)))"
        tiles = blocks.selectExpr(
            "*", f"explode(slice({tile_keys}, 1, IF(n_blocks > 1, 2, 1))) AS tile"
        )
        edges = store(self._compare(tiles, spanning=True), "links")
        components = _find_connected_components(edges)

        multi_block_members = blocks.where("n_blocks > 1").select(
            *self._members.columns, "block"
        )
        if not multi_block_members.isEmpty():
            tiles = _replicate_to_block_pairs(
                self._in_blocks(
                    _with_settled_flag(self._bridges(multi_block_members, components))
                )
            )
            cross_block_edges = store(self._compare(tiles, spanning=True), "links")
            if not cross_block_edges.isEmpty():
                components = _find_connected_components(edges.union(cross_block_edges))
        labelled_nodes = self._representatives.join(components, "node", "left")
        return self._per_document(
            labelled_nodes.selectExpr("digest", "coalesce(component, node) AS node"),
            "component_id",
        )

    def _neighbourhoods(self) -> DataFrame:
        """Return the members of each `neighbourhood`, with their `node`, `weight` and `leads` flag.

        All sets containing a rare shingle are assigned to the neighbourhood of the one with the lowest
        id hash, so near duplicates are compared once or twice rather than once per shared shingle.
        Only a member with `leads` set can be the smaller set of a pair. The others need not be compared
        with each other, and are pruned early if the size range of the leading members rules out a match.
        """
        postings = self._sets.join(
            self._representatives, ["digest", "node"], "left_semi"
        ).selectExpr(
            "node",
            "n_shingles",
            "n_shared",
            "n_leading",
            "posexplode(rarest) AS (position, shingle)",
        )
        shared_shingles = (
            postings.groupBy("shingle")
            .agg(
                *exprs(
                    "min(xxhash64(node)) AS neighbourhood",
                    "count(*) > 1 AND max(position < n_leading) AS links",
                )
            )
            .where("links")
        )
        members = (
            join_dimension(postings, shared_shingles, ["shingle"])
            .groupBy("neighbourhood", "node", "n_shingles", "n_shared")
            .agg(F.expr("max(position < n_leading) AS leads"))
        )
        members = store(members, "members")
        size_bounds = (
            members.where("leads")
            .groupBy("neighbourhood")
            .agg(*exprs("min(n_shingles) AS least_size", "max(n_shared) AS most_size"))
        )
        return (
            join_dimension(members, size_bounds, ["neighbourhood"])
            .selectExpr("*", "least(n_shared, most_size) AS most_overlap")
            .selectExpr(
                "*",
                "n_shingles + greatest(least_size - most_overlap, 0) AS least_union",
            )
            .where(
                f"leads OR 100 * most_overlap >= {self._options.percent} * least_union"
            )
            .selectExpr(
                "neighbourhood",
                "node",
                f"greatest(n_shared, {_MIN_WEIGHT}) AS weight",
                "leads",
            )
        )

    def _in_blocks(self, members: DataFrame) -> DataFrame:
        """Hash-partition each neighbourhood into `n_blocks` blocks. The first `n_open` hold the unsettled members."""
        capacity = self._options.block_shingles
        block_counts = members.groupBy("neighbourhood").agg(
            *exprs(
                f"ceil(sum(IF(is_settled, 0, weight)) / {capacity}) AS n_open",
                f"ceil(sum(IF(is_settled, weight, 0)) / {capacity}) AS n_settled",
            )
        )
        member_hash = "xxhash64(node, neighbourhood)"
        return join_dimension(
            members, block_counts.where("n_open > 0"), ["neighbourhood"]
        ).selectExpr(
            "*",
            "n_open + n_settled AS n_blocks",
            f"IF(is_settled, n_open + pmod({member_hash}, n_settled), pmod({member_hash}, n_open)) AS block",
        )

    def _bridges(self, blocks: DataFrame, components: DataFrame) -> DataFrame:
        """Return members that may match outside their current `component`. `leads` marks a possible smaller set."""
        percent = self._options.percent
        labelled_members = blocks.join(components, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
        leads_condition = (
            f"leads AND {100 + percent} * most_overlap >= {2 * percent} * n_shingles"
        )
        candidates = (
            with_max_overlap(self._with_sets(labelled_members))
            .where(f"100 * most_overlap >= {percent} * n_shingles")
            .groupBy("neighbourhood", "node", "component")
            .agg(*exprs("max(weight) AS weight", f"max({leads_condition}) AS leads"))
        )
        return store(candidates, "members")

    def _compare(self, tiles: DataFrame, *, spanning: bool) -> DataFrame:
        """Self-join the shingle sets within each tile and return the resulting edges."""
        percent = self._options.percent
        return (
            self._with_sets(tiles.select("neighbourhood", "tile", "node", "component"))
            .groupBy("neighbourhood", "tile")
            .applyInArrow(
                lambda tile: _join_tile(tile, percent, spanning),
                "a long, b long, similarity double",
            )
        )

    def _with_sets(self, members: DataFrame) -> DataFrame:
        """Add `n_shingles` and `shared`. A shuffle hash join built on the narrow side avoids sorting the sets."""
        return members.hint("shuffle_hash").join(
            self._sets.select("node", "n_shingles", "shared"), "node"
        )

    def _per_document(self, nodes: DataFrame, output_col: str) -> DataFrame:
        """Label each row with the `node` for its `digest`, or with its own `doc_id` if the digest is null."""
        profiles = self._profiles.select("doc_id", "n_shingles", "digest")
        labelled_docs = join_dimension(
            profiles.where("digest IS NOT NULL"), nodes, ["digest"]
        ).select("doc_id", "n_shingles", "node")
        return (
            profiles.where("digest IS NULL")
            .selectExpr("doc_id", "n_shingles", f"doc_id AS {output_col}")
            .union(labelled_docs)
        )


def drop_near_duplicates(
    docs: DataFrame, options: JoinOptions = JoinOptions()
) -> DataFrame:
    """Keep the lowest-id document of each cluster, with all columns. Rows with the same id and text are deduplicated."""
    grouped_by_id = JaccardJoin(docs, options).groups().groupBy("doc_id")
    duplicate_flags = grouped_by_id.agg(
        *exprs(
            "min(component_id) < doc_id AS is_duplicate", "count(*) > 1 AS is_repeated"
        )
    )
    duplicate_flags = store(
        duplicate_flags.where("is_duplicate OR is_repeated"), "duplicates"
    )
    candidate_docs, unique_docs = split_by_key_bitmap(
        docs.selectExpr("bigint(doc_id) AS doc_id", "struct(*) AS doc"),
        duplicate_flags,
        "doc_id",
    )
    deduplicated_docs = (
        candidate_docs.join(
            duplicate_flags.where("is_duplicate"), "doc_id", "left_anti"
        )
        .selectExpr(
            "doc",
            "row_number() OVER (PARTITION BY doc_id, xxhash64(doc.text) ORDER BY doc_id) AS copy",
        )
        .where("copy = 1")
    )
    return unique_docs.select("doc.*").union(deduplicated_docs.select("doc.*"))


def _replicate_to_block_pairs(blocks: DataFrame) -> DataFrame:
    """Replicate members to one `tile` per block pair, skipping settled-settled pairs. A sole block pairs with itself."""
    return (
        blocks.selectExpr(
            "*", "explode(sequence(0, IF(is_settled, n_open, n_blocks) - 1)) AS partner"
        )
        .where("partner != block OR n_blocks = 1")
        .selectExpr("*", "sort_array(array(block, partner)) AS tile")
    )


def _with_settled_flag(members: DataFrame) -> DataFrame:
    """Add `is_settled`, which marks members that do not need to be compared with each other.

    In each neighbourhood, these are the largest component or the non-leading members, whichever is larger.
    """
    neighbourhood_stats = (
        members.groupBy("neighbourhood", "component")
        .agg(*exprs("count(*) AS size", "count_if(NOT leads) AS followers"))
        .groupBy("neighbourhood")
        .agg(
            *exprs(
                "max(struct(size, component)) AS largest", "sum(followers) AS followers"
            )
        )
    )
    is_settled = "IF(followers > largest.size, NOT leads, component = largest.component) AS is_settled"
    return store(
        join_dimension(members, neighbourhood_stats, ["neighbourhood"]).selectExpr(
            *members.columns, is_settled
        ),
        "members",
    )


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` in the edge list, with the lowest id in its connected component as `component`."""
    string_components = connected_components(
        edges.selectExpr("string(a) AS a", "string(b) AS b")
    )
    nodes = string_components.selectExpr("bigint(node) AS node", "component AS name")
    min_ids = nodes.groupBy("name").agg(F.expr("min(node) AS component"))
    return store(
        join_dimension(nodes, min_ids, ["name"]).select("node", "component"),
        "components",
    )


def _join_tile(tile: pa.Table, percent: int, spanning: bool) -> pa.Table:
    nodes = tile["node"].to_pylist()
    shingle_sets = [
        np.frombuffer(buffer, np.uint64) for buffer in tile["shared"].to_pylist()
    ]
    tree = SignatureTree(
        shingle_sets,
        tile["n_shingles"].to_pylist(),
        tile["component"].to_pylist(),
        percent,
        spanning,
    )
    edges = [
        {
            "a": min(nodes[a], nodes[b]),
            "b": max(nodes[a], nodes[b]),
            "similarity": similarity,
        }
        for a, b, similarity in tree.links()
    ]
    return pa.Table.from_pylist(edges, _EDGE_SCHEMA)
