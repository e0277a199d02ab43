"""Sessionization of each key's rows by inactivity gap."""

from __future__ import annotations

from pyspark.sql import DataFrame

from termwise.functions.columns import exprs
from termwise.functions.dates import MICROS_PER_HOUR
from termwise.operators.joins import join_dimension


def with_session_start(
    df: DataFrame, key: str, timestamp_column: str, gap_hours: int
) -> DataFrame:
    """Add `session_start`. A session continues while each row is at most `gap_hours` after the previous one.

    Rows in the same `gap_hours` time bucket always share a session, so the window runs over buckets, whose
    number is bounded by the time range even for a hot key. Rows with a null key or timestamp are dropped.
    """
    bucketed = df.selectExpr(
        "*", f"floor(unix_seconds({timestamp_column}) / {gap_hours * 3600}) AS _slot"
    )
    window_spec = f"(PARTITION BY {key} ORDER BY _slot)"
    sessions = (
        bucketed.groupBy(key, "_slot")
        .agg(
            *exprs(
                f"min({timestamp_column}) AS first_seen",
                f"max({timestamp_column}) AS last_seen",
            )
        )
        .selectExpr(
            "*",
            f"unix_micros(first_seen) - unix_micros(lag(last_seen) OVER {window_spec}) AS silence",
        )
        .selectExpr(
            key,
            "_slot",
            f"max(IF(silence <= {gap_hours * MICROS_PER_HOUR}, NULL, first_seen)) OVER {window_spec} AS session_start",
        )
    )
    return join_dimension(bucketed, sessions, [key, "_slot"]).drop("_slot")
