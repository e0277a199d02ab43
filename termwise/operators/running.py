"""Skew-tolerant running aggregates for keys that may be too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame

from termwise.functions.columns import exprs
from termwise.operators.skew import NO_HOT_KEYS, build_hot_key_condition
from termwise.sources.scratch import materialize

# Slices are hash-partitioned across tasks, which balances the load only if each task gets several.
_SLICES_PER_TASK = 4
_WINDOW_FRAMES = {
    "so_far": "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW",
    "before": "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING",
    "all": "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING",
}


@dataclass(frozen=True)
class RunningAggregate:
    """The sum or maximum of the SQL expression `value` over a key's window frame; null if the frame has no values.

    `rows` selects the frame: "so_far" (up to and including the current row), "before" (preceding rows
    only) or "all". The maximum of a struct that starts with the ordering columns gives the latest value
    with "so_far", like an as-of join, and the previous value with "before", like `lag`.
    """

    function: Literal["sum", "max"]
    value: str
    rows: Literal["so_far", "before", "all"] = "so_far"

    def over(self, keys: Sequence[str], order: Sequence[str]) -> str:
        """Return SQL for the aggregate as a plain window function."""
        window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)} {_WINDOW_FRAMES[self.rows]}"
        return f"{self.function}({self.value}) OVER ({window})"

    def combine(self, carried: str, local: str) -> str:
        """Return SQL that combines the aggregate carried over from other slices with the slice-local one."""
        if self.rows == "all":
            return carried
        if self.function == "sum":
            return f"coalesce({carried} + {local}, {carried}, {local})"
        return f"greatest({carried}, {local})"


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, RunningAggregate],
    *,
    hot: str | None = None,
) -> DataFrame:
    """Add running aggregates per key, like a window function, without sending a hot key to a single task.

    Regular keys use a plain window. Rows of hot keys are range-partitioned by ascending `order` into slices
    of roughly equal size, however skewed the ordering values are. Null is treated like any other key.

    `hot` is a condition from `skew.build_hot_key_condition`, for callers that can count the keys more cheaply
    than by computing `df`. It affects only how the work is distributed, never the result.
    """
    hot = hot or build_hot_key_condition(df, keys)
    window_exprs = [
        f"{aggregate.over(keys, order)} AS {name}" for name, aggregate in totals.items()
    ]
    if hot == NO_HOT_KEYS:
        return df.selectExpr("*", *window_exprs)
    # Materialize to compute the input only once and to stabilize the row IDs used to split ties across slices.
    materialized = materialize(
        df.selectExpr("*", "monotonically_increasing_id() AS _number"), "timeline"
    )
    regular_result = materialized.where(f"NOT ({hot})").selectExpr("*", *window_exprs)
    hot_result = _aggregate_across_slices(
        _assign_range_slices(materialized.where(hot), keys, [*order, "_number"]),
        order,
        totals,
    )
    return regular_result.unionByName(hot_result.drop("_slice")).drop("_number")


def _assign_range_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add each row's `_slice`. Spark samples range bounds randomly, so the result is materialized for consistent reads."""
    num_slices = _SLICES_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    slice_expr = f"struct(struct({', '.join(keys)}) AS key, spark_partition_id() AS position) AS _slice"
    return materialize(
        df.repartitionByRange(num_slices, *exprs(*keys, *order)).selectExpr(
            "*", slice_expr
        ),
        "slices",
    )


def _aggregate_across_slices(
    sliced: DataFrame, order: Sequence[str], totals: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Aggregate within each slice, then combine with the carry-over from a window over the per-slice totals."""
    slice_total_exprs = []
    carry_exprs = []
    local_exprs = []
    combined_exprs = []
    for name, aggregate in totals.items():
        carry_aggregate = RunningAggregate(
            aggregate.function, name, "all" if aggregate.rows == "all" else "before"
        )
        slice_total_exprs.append(f"{aggregate.function}({aggregate.value}) AS {name}")
        carry_exprs.append(
            f"{carry_aggregate.over(['_slice.key'], ['_slice.position'])} AS _carried_{name}"
        )
        local_exprs.append(f"{aggregate.over(['_slice'], order)} AS _local_{name}")
        combined_exprs.append(
            f"{aggregate.combine(f'_carried_{name}', f'_local_{name}')} AS {name}"
        )
    carry_overs = (
        sliced.groupBy("_slice")
        .agg(*exprs(*slice_total_exprs))
        .selectExpr("_slice", *carry_exprs)
    )
    return (
        sliced.selectExpr("*", *local_exprs)
        .join(carry_overs, "_slice")
        .selectExpr(*sliced.columns, *combined_exprs)
    )
