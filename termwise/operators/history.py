"""Slowly changing dimension (SCD) Type 2 history for a source table that holds only current state.

A history row is a source row plus `version_no`, `valid_from` and `valid_to`. Changes are detected
solely by a later update timestamp. A key that is missing from the source has its version closed
at the run timestamp, and gets a new version if it reappears.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwise.functions.dates import to_micros


def initialize_history(source: DataFrame, timestamp_col: str) -> DataFrame:
    """Build the initial history, with one open version per source row, marked `is_latest`."""
    return source.selectExpr(
        "*",
        "1 AS version_no",
        f"{timestamp_col} AS valid_from",
        "CAST(NULL AS timestamp) AS valid_to",
        "true AS is_latest",
    )


def update_history(
    latest: DataFrame,
    source: DataFrame,
    key: str,
    timestamp_col: str,
    run_at: datetime,
    *,
    close_missing: bool = True,
) -> DataFrame:
    """Merge `source`, which has one row per key, with each key's latest version, whether open or closed.

    Returns those versions, closed where necessary, and the newly opened ones. `is_latest` marks the
    rows that the next run needs; all other rows are immutable.
    """
    joined = (
        latest.selectExpr(key, "struct(*) AS old")
        .join(source.selectExpr(key, "struct(*) AS new"), key, "full")
        .selectExpr("*", "old IS NOT NULL AND old.valid_to IS NULL AS was_open")
        .selectExpr(
            "*",
            f"new IS NOT NULL AND (NOT was_open OR (new.{timestamp_col} > old.{timestamp_col}) IS TRUE) AS opens",
        )
    )
    closed_at = f"""CASE WHEN NOT was_open THEN old.valid_to
                         WHEN opens THEN new.{timestamp_col}
                         WHEN new IS NULL AND {close_missing} THEN timestamp_micros({to_micros(run_at)}) END"""
    old_columns, new_columns = (
        ", ".join(f"{side}.{name}" for name in source.columns)
        for side in ("old", "new")
    )
    versions = joined.selectExpr(
        f"""inline(array(
            struct({old_columns}, old.version_no, old.valid_from, {closed_at} AS valid_to, NOT opens AS is_latest),
            IF(opens, struct({new_columns}, coalesce(old.version_no, 0) + 1 AS version_no,
                             new.{timestamp_col} AS valid_from, NULL AS valid_to, true AS is_latest), NULL)))"""
    )
    return versions.where("version_no IS NOT NULL")


def flag_version_changes(
    snapshots: DataFrame, runs: DataFrame, key: str, timestamp_col: str
) -> DataFrame:
    """Flag source rows whose key was absent from the previous run (`arrives`) or that start a version (`opens`).

    `runs` has one row per `run_at` and `snapshots` has one source row per `run_at` and key, so window
    partitions and the broadcast are bounded by the number of runs. `stay` numbers each sequence of
    consecutive runs that contain the key, and `gone_at` is the first run after that sequence.
    """
    schedule = F.broadcast(
        runs.selectExpr("run_at", "lead(run_at) OVER (ORDER BY run_at) AS _next_run")
    )
    key_window = f"PARTITION BY {key} ORDER BY run_at"
    presence_window = f"PARTITION BY {key}, stay ORDER BY run_at"
    prev_max_timestamp = f"max({timestamp_col}) OVER ({presence_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        snapshots.join(schedule, "run_at")
        .selectExpr(
            "*", f"NOT (lag(_next_run) OVER ({key_window}) <=> run_at) AS arrives"
        )
        .selectExpr("*", f"count_if(arrives) OVER ({key_window}) AS stay")
        .selectExpr(
            "* EXCEPT (_next_run)",
            f"arrives OR (first({timestamp_col}) OVER ({presence_window}) IS NOT NULL AND {timestamp_col} > {prev_max_timestamp}) IS TRUE AS opens",
            f"last(_next_run) OVER ({presence_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS gone_at",
        )
    )


def replay_history(
    snapshots: DataFrame, runs: DataFrame, key: str, timestamp_col: str
) -> DataFrame:
    """Compute the history that a series of runs would produce, in a single pass, for backfills.

    See `flag_version_changes` for the arguments.
    """
    return (
        flag_version_changes(snapshots, runs, key, timestamp_col)
        .where("opens")
        .selectExpr(
            *(name for name in snapshots.columns if name != "run_at"),
            f"row_number() OVER (PARTITION BY {key} ORDER BY run_at) AS version_no",
            f"{timestamp_col} AS valid_from",
            f"coalesce(lead({timestamp_col}) OVER (PARTITION BY {key}, stay ORDER BY run_at), gone_at) AS valid_to",
        )
    )
