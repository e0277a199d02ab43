"""SCD Type 2 subscription history, maintained by comparing successive billing exports."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame

from termwise.functions.dates import from_micros, to_micros
from termwise.operators.history import (
    update_history,
    replay_history,
    initialize_history,
)
from termwise.operators.rows import deduplicate_by_key
from termwise.sources.tables import Layout, Table

NAME = "subscription_snapshot"
# Each run rewrites only the latest version of each subscription. Superseded versions are append-only.
LAYOUT = Layout("is_latest", cluster_by=("subscription_id",))

# Sort columns for selecting the latest raw row per subscription, in order of precedence.
LATEST_VERSION_ORDER = (
    "updated_at",
    "current_term_start",
    "status",
    "mrr",
    "current_term_end",
    "plan_id",
    "customer_id",
)
_SCD_ID = "md5(concat(coalesce(string(unix_micros(updated_at)), ''), '|', subscription_id)) AS scd_id"


def newest_versions(raw: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest raw row per subscription and `extra_keys`. String case is preserved."""
    return deduplicate_by_key(
        raw.where("subscription_id IS NOT NULL"),
        ["subscription_id", *extra_keys],
        LATEST_VERSION_ORDER,
    )


def apply_snapshot(
    table: Table, raw: DataFrame, run_at: datetime, *, close_missing: bool = True
) -> None:
    """Merge the current billing state into the history table. This operation is idempotent.

    With `close_missing`, a subscription missing from the input is treated as a hard delete, and its
    open version is closed at `run_at`.
    """
    source = newest_versions(raw)
    if table.exists:
        latest = table.read(["true"])
        versions = update_history(
            latest,
            source,
            "subscription_id",
            "updated_at",
            run_at,
            close_missing=close_missing,
        )
    else:
        versions = initialize_history(source, "updated_at")
    table.update(
        versions.selectExpr("*", _SCD_ID), replacing=["true"], run_id=to_micros(run_at)
    )


def iter_pending_exports(
    table: Table, exports: DataFrame
) -> Iterator[tuple[datetime, DataFrame]]:
    """Yield the timestamp and rows of each export not yet loaded into the table, oldest first.

    The table's `run_id` is the high-water mark: the last loaded export's timestamp, in microseconds. If
    the table does not exist and there are no exports, one empty export is yielded so that it gets created.
    """
    if table.run_id is not None:
        exports = exports.where(f"exported_at > timestamp_micros({table.run_id})")
    export_times = sorted(
        micros
        for (micros,) in exports.selectExpr("unix_micros(exported_at)")
        .distinct()
        .collect()
    )
    for micros in export_times if export_times or table.exists else [0]:
        yield from_micros(micros), exports.where(
            f"exported_at = timestamp_micros({micros})"
        ).drop("exported_at")


def snapshot_pending_exports(table: Table, exports: DataFrame) -> None:
    """Snapshot every export that is newer than the table's high-water mark."""
    for exported_at, export in iter_pending_exports(table, exports):
        apply_snapshot(table, export, exported_at)


def build_history_from_exports(exports: DataFrame) -> DataFrame:
    """Compute the history that snapshotting every export would produce, without persisting it."""
    runs = exports.withColumnRenamed("exported_at", "run_at")
    snapshots = newest_versions(runs, "run_at")
    return replay_history(
        snapshots, runs.select("run_at").distinct(), "subscription_id", "updated_at"
    )
