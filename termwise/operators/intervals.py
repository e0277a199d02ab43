"""Point-in-time lookups against intervals that may overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwise.functions.columns import exprs
from termwise.operators.joins import join_dimension
from termwise.operators.rows import union_by_name
from termwise.operators.running import RunningAggregate, with_running_aggregates
from termwise.sources.scratch import materialize

# Offset added to epoch microseconds so that all timestamps are non-negative.
_TIME_OFFSET = 1 << 61
_MAX_TIME = (1 << 62) - 1


def point_in_time_lookup(
    points: DataFrame,
    intervals: DataFrame,
    key: str,
    timestamp_col: str,
    value_col: str,
    hot: str | None = None,
) -> DataFrame:
    """Add to each point the count and maximum value of the same-key intervals that contain its timestamp.

    `points` must be distinct. Intervals are half-open, [`valid_from`, `valid_to`), and a null end is
    unbounded. Null keys, timestamps and starts never match. The result has the columns of `points`,
    followed by `matches` and `value_col`. For `hot`, see `running.with_running_aggregates`.

    A range join would pair every point of a hot key with every one of its intervals. Instead, time
    is bucketed into cells of 2^level microseconds. Each interval has one level at which its endpoints
    fall in adjacent cells, the first even and the second odd: it covers a suffix of the first cell and
    a prefix of the second. The intervals that contain a point can therefore be computed as a running
    aggregate within each cell, ascending in even cells and descending in odd ones. Each interval
    produces two rows, and each point produces one row per level used by its key.
    """
    bounds = (
        intervals.selectExpr(
            key,
            value_col,
            f"unix_micros(valid_from) + {_TIME_OFFSET} AS _first",
            f"coalesce(unix_micros(valid_to) + {_TIME_OFFSET} - 1, {_MAX_TIME}) AS _last",
        )
        .where(f"{key} IS NOT NULL AND _first <= _last")
        .selectExpr("*", "length(bin(_first ^ _last)) - 1 AS _level")
    )
    bounds = materialize(bounds, "intervals")
    endpoints = bounds.selectExpr(
        key,
        value_col,
        "_level",
        "explode(array_distinct(array(_first, _last))) AS _time",
    )
    levels = bounds.groupBy(key).agg(F.expr("collect_set(_level) AS _levels"))
    point_struct = f"struct({', '.join(points.columns)})"
    probes = join_dimension(points, levels, [key], "left", hot).selectExpr(
        key,
        f"{point_struct} AS _point",
        f"explode_outer(IF({timestamp_col} IS NULL, NULL, _levels)) AS _level",
        f"unix_micros({timestamp_col}) + {_TIME_OFFSET} AS _time",
    )
    # Points that cannot match have a null level, so hash each into its own cell.
    bucketed = (
        union_by_name([endpoints, probes])
        .selectExpr(
            "*", "coalesce(shiftright(_time, _level), xxhash64(_point)) AS _cell"
        )
        .selectExpr(
            "*",
            "IF(_cell % 2 = 0, _time, -_time) AS _position",
            "_point IS NOT NULL AS _is_point",
        )
    )
    running_aggregates = with_running_aggregates(
        bucketed,
        keys=[key, "_level", "_cell"],
        order=["_position", "_is_point"],
        hot=hot,
        totals={
            "matches": RunningAggregate("sum", "IF(_is_point, 0, 1)"),
            "greatest": RunningAggregate("max", value_col),
        },
    )
    return (
        running_aggregates.where("_is_point")
        .groupBy("_point")
        .agg(*exprs("sum(matches) AS matches", f"max(greatest) AS {value_col}"))
        .selectExpr("_point.*", "matches", value_col)
    )
