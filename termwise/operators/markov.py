"""Expected visit counts in a sparse absorbing Markov chain with any number of states.

The visit counts are entries of the fundamental matrix, the inverse of I - Q, which is dense even when the
chain is sparse. Only the required entries are therefore computed (selected inversion; Takahashi, Fagan and
Chin, 1973). Low-degree states are eliminated in batches, the remaining densely connected core is inverted,
and the eliminated states are then recovered by back-substitution in reverse order.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwise.functions.columns import exprs, literal, one_of
from termwise.operators import kernels
from termwise.operators.rows import union_by_name
from termwise.sources.scratch import materialize

STATES_PER_TILE = 500
# A state is eliminated only if at most this many paths pass through it (in-degree times out-degree).
MAX_BYPASS_PATHS = 400
# Elimination stops when a pass would remove less than this fraction of the states, or only one state.
MIN_ELIMINATION_RATIO = 0.03


def compute_state_probabilities(
    transitions: DataFrame,
    start: str,
    goal: str,
    states_per_tile: int = STATES_PER_TILE,
) -> DataFrame:
    """Return each `state`'s probability of being reached from `start` (`reached`) and of ending in `goal` (`succeeds`).

    `transitions` holds the `probability` of moving from `a` to `b`. Every walk must be able to reach an absorbing
    state (one with no outgoing transitions), and succeeds if that state is `goal`. No transition may lead to `start`.
    """
    states = transitions.selectExpr("explode(array(a, b)) AS state").distinct()
    # Each transition from a to b yields the visits from b to a. Add zero-probability transitions for the other required entries.
    placeholder_transitions = states.selectExpr(
        f"stack(3, state, state, state, {literal(start)}, {literal(goal)}, state) AS (a, b)",
        "0D AS probability",
    )
    chain = _sum_transitions(union_by_name([transitions, placeholder_transitions]))
    elimination_passes = []
    while (paths := _find_bypass_paths(chain, (start, goal))) is not None:
        elimination_passes.append(paths)
        for endpoint in "ab":
            chain = chain.join(
                paths.selectExpr(f"via AS {endpoint}").distinct(), endpoint, "left_anti"
            )
        chain = _sum_transitions(
            union_by_name(
                [
                    chain,
                    paths.selectExpr(
                        "a", "b", "arrival * stays * departure AS probability"
                    ),
                ]
            )
        )

    visits = compute_expected_visits(
        chain.where("probability > 0 OR a = b"), states_per_tile
    )
    for paths in reversed(elimination_passes):
        visits = materialize(
            visits.unionByName(_compute_eliminated_visits(paths, visits)), "visits"
        )
    state_roles_sql = f"stack(3, IF(a = b, a, NULL), 0, IF(a = {literal(start)}, b, NULL), 1, IF(b = {literal(goal)}, a, NULL), 2)"
    return (
        visits.selectExpr("visits", f"{state_roles_sql} AS (state, role)")
        .where("state IS NOT NULL")
        .groupBy("state")
        .agg(
            *exprs(
                "sum(IF(role = 1, visits, 0)) / sum(IF(role = 0, visits, 0)) AS reached",
                "sum(IF(role = 2, visits, 0)) AS succeeds",
            )
        )
    )


def compute_expected_visits(
    transitions: DataFrame, states_per_tile: int = STATES_PER_TILE
) -> DataFrame:
    """Return the expected number of `visits` to state `b` for a walk starting in `a`, omitting unreachable pairs.

    This computes the full inverse and is intended for chains that are already dense. States are hashed into
    blocks, and each pass eliminates one block with one task per tile, so no process holds the whole matrix.
    """
    states = transitions.selectExpr("explode(array(a, b)) AS a").distinct()
    num_blocks = ceil(states.count() / states_per_tile)
    entries = states.selectExpr("a", "a AS b", "1D AS value").union(
        transitions.selectExpr("a", "b", "-probability")
    )
    for pivot in range(num_blocks):
        block_exprs = (
            f"pmod(hash({endpoint}), {num_blocks}) AS {endpoint}_block"
            for endpoint in "ab"
        )
        tiles = entries.selectExpr("*", *block_exprs, f"{pivot} AS pivot")
        for endpoint in "ab":
            target_tiles_sql = f"IF({endpoint}_block = pivot, sequence(0, {num_blocks - 1}), array({endpoint}_block))"
            tiles = tiles.selectExpr(
                "*", f"explode({target_tiles_sql}) AS {endpoint}_tile"
            )
        eliminated = tiles.groupBy("a_tile", "b_tile", "pivot").applyInArrow(
            kernels.eliminate_tile, "a string, b string, value double"
        )
        entries = materialize(eliminated, "inverse")
    return entries.withColumnRenamed("value", "visits")


def _sum_transitions(transitions: DataFrame) -> DataFrame:
    return materialize(
        transitions.groupBy("a", "b").agg(F.expr("sum(probability) AS probability")),
        "chain",
    )


def _find_bypass_paths(
    chain: DataFrame, protected_states: tuple[str, str]
) -> DataFrame | None:
    """Return each path from `a` to `b` through a state to eliminate (`via`), or None if too few states qualify.

    No two selected states are adjacent. Each path has its `arrival` and `departure` probabilities and
    `stays`, the expected number of consecutive visits to `via`.
    """
    edges = chain.where("a != b")
    costs = (
        edges.selectExpr("stack(2, a, true, b, false) AS (via, leaves)")
        .groupBy("via")
        .agg(F.expr("count_if(leaves) * count_if(NOT leaves) AS ways"))
    )
    candidates = costs.where(
        f"ways <= {MAX_BYPASS_PATHS} AND NOT {one_of('via', protected_states)}"
    )
    ranks = candidates.selectExpr("via", "struct(ways, xxhash64(via), via) AS rank")
    adjacent_candidates = edges.join(ranks.toDF("a", "a_rank"), "a").join(
        ranks.toDF("b", "b_rank"), "b"
    )
    excluded = adjacent_candidates.selectExpr("greatest(a_rank, b_rank).via AS via")
    self_loops = chain.where("a = b").selectExpr(
        "a AS via", "1 / (1 - probability) AS stays"
    )
    selected = materialize(
        self_loops.join(candidates, "via", "left_semi").join(
            excluded, "via", "left_anti"
        ),
        "bypassed",
    )
    if selected.count() < max(2, MIN_ELIMINATION_RATIO * self_loops.count()):
        return None
    in_edges = edges.selectExpr("a", "b AS via", "probability AS arrival")
    out_edges = edges.selectExpr("a AS via", "b", "probability AS departure")
    return materialize(selected.join(in_edges, "via").join(out_edges, "via"), "ways")


def _compute_eliminated_visits(paths: DataFrame, visits: DataFrame) -> DataFrame:
    """Compute the visits between eliminated states and their neighbours from each path's reverse visits (`b` to `a`)."""
    with_reverse_visits = paths.join(
        visits.selectExpr("b AS a", "a AS b", "visits AS back"), ["a", "b"]
    )
    terms = with_reverse_visits.selectExpr(
        """stack(3, via, a, stays * departure * back,
                    b, via, back * arrival * stays,
                    via, via, stays * departure * back * arrival * stays) AS (a, b, visits)"""
    )
    initial_visits = paths.selectExpr(
        "via AS a", "via AS b", "stays AS visits"
    ).distinct()
    return (
        union_by_name([terms, initial_visits])
        .groupBy("a", "b")
        .agg(F.expr("sum(visits) AS visits"))
    )
