"""Resolve a single end-of-day subscription state for each customer and date.

Each subscription version covers its own term, and a later update does not close an earlier
version, so several can cover the same day. Overlaps are resolved on date spans (see
`termwise.operators.spans`), which are exploded to daily rows only when the table is written.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwise.functions.columns import exprs, literal, one_of
from termwise.functions.dates import end_of_utc_day
from termwise.functions.status import PAYING_STATUSES, status_priority
from termwise.operators.merge import merge_spans
from termwise.operators.sizing import fits_broadcast
from termwise.operators.skew import build_hot_key_condition
from termwise.operators.spans import (
    collapse_days_unpartitioned,
    resolve_overlaps,
    repartition_by_week,
    explode_days,
)
from termwise.settings import Settings
from termwise.sources.tables import Layout, Table

NAME = "subscriptions_eod_status"
LAYOUT = Layout(
    partition_by="date",
    cluster_by=("customer_id", "subscription_id"),
    rarely_repeated=("customer_id", "subscription_id", "updated_at"),
    dense=True,
)
COLUMNS = (
    "customer_id",
    "date",
    "subscription_id",
    "plan_id",
    "status",
    "mrr",
    "is_active",
    "is_trial",
    "current_term_start_date",
    "current_term_end_date",
    "updated_at",
)

_TIE_BREAKERS = (
    "mrr",
    "updated_at",
    "subscription_id",
    "current_term_start_date",
    "current_term_end_date",
    "plan_id",
    "status",
)


def version_sort_key() -> Column:
    """Return a struct sort key that is greatest for the preferred version: status priority, then tie-breakers."""
    return F.struct(
        (-status_priority("status")).alias("strength"), *exprs(*_TIE_BREAKERS)
    )


def build_term_spans(
    versions: DataFrame, as_of: date, since: date | None = None
) -> DataFrame:
    """Add each staged version's term as `first_date` and `last_date`, clipped to `since` through `as_of`.

    Open-ended terms run through `as_of`. Versions that cover no day in the range are dropped.
    """
    started_versions = versions.where("current_term_start_date IS NOT NULL")
    first_date_sql = "current_term_start_date"
    if since:
        # Filter on the raw timestamp so predicate pushdown can skip old files. The margin covers every time zone.
        cutoff_ts = literal(end_of_utc_day(since - timedelta(days=2)))
        started_versions = started_versions.where(
            f"current_term_end IS NULL OR current_term_end >= {cutoff_ts}"
        )
        first_date_sql = f"greatest({first_date_sql}, DATE '{since}')"
    last_date_sql = f"least(current_term_end_date, DATE '{as_of}')"
    clipped = started_versions.selectExpr(
        "*", f"{first_date_sql} AS first_date", f"{last_date_sql} AS last_date"
    )
    return clipped.where("first_date <= last_date")


def build_state_spans(
    versions: DataFrame,
    as_of: date,
    since: date | None = None,
    per: Sequence[str] = ("customer_id",),
    *,
    hot: str | None = None,
) -> DataFrame:
    """Return each customer's top-ranked version per day as non-overlapping spans. Null IDs form one group.

    Duplicate versions do not affect the result. A version's days may be split across several spans.
    See `spans.resolve_overlaps` for `hot`.
    """
    candidates = build_term_spans(versions, as_of, since).withColumn(
        "version", version_sort_key()
    )
    return _unpack_states(resolve_overlaps(candidates, per, "version", hot=hot))


def get_state_on_date(versions: DataFrame, day: date) -> DataFrame:
    """Return each customer's top-ranked version on the given day."""
    candidates = build_term_spans(versions, day, since=day)
    return _unpack_states(
        candidates.groupBy("customer_id").agg(
            F.max(version_sort_key()).alias("version")
        )
    )


def customer_days(states: DataFrame, columns: Sequence[str] = COLUMNS) -> DataFrame:
    """Explode state spans to one row per customer and day."""
    return explode_days(states).selectExpr(*columns)


def expand_days_for_write(
    states: DataFrame, columns: Sequence[str] = COLUMNS
) -> DataFrame:
    """Return the same rows as `customer_days`, repartitioned so that each date is written to few files.

    Rows within each date follow the `LAYOUT` sort order. Unless the states are small enough to broadcast,
    each task also holds only a few dates, so the rows can be written with `in_order=True`.
    """
    return customer_days(repartition_by_week(states, *LAYOUT.cluster_by), columns)


def rebuild(
    table: Table,
    versions: DataFrame,
    settings: Settings,
    *,
    columns: Sequence[str] = COLUMNS,
    run_id: int | None = None,
) -> None:
    """Overwrite the table with all days through the as-of date."""
    states = _prune_columns(
        build_state_spans(
            versions, settings.as_of, hot=_detect_hot_customers(versions)
        ),
        columns,
    )
    table.replace(
        expand_days_for_write(states, columns),
        run_id=run_id,
        in_order=not fits_broadcast(states),
    )


def merge_recent(
    table: Table,
    versions: DataFrame,
    settings: Settings,
    *,
    columns: Sequence[str] = COLUMNS,
    run_id: int | None = None,
) -> None:
    """Recompute and upsert all days from the latest stored date minus the lookback through the as-of date.

    Earlier partitions are neither read nor written, and no stored customer-day is deleted. An empty table
    is built in full. The table schema evolves to the given `columns`, so a model change needs no rebuild.

    Rows with a null customer ID never match the merge key and are inserted again by every merge. To stay
    idempotent, a restarted job passes the same `run_id`, which makes an already committed merge a no-op.
    """
    if run_id is not None and table.run_id == run_id:
        return
    stored_partitions = table.partitions
    if not stored_partitions:
        rebuild(table, versions, settings, columns=columns, run_id=run_id)
        return
    since = date.fromisoformat(stored_partitions[-1]) - timedelta(
        days=settings.merge_lookback_days
    )
    merge_partitions = [
        day
        for day in stored_partitions
        if since <= date.fromisoformat(day) <= settings.as_of
    ]
    stored_spans = collapse_days_unpartitioned(
        _prune_columns(table.read_as_written(merge_partitions), columns), "customer_id"
    )
    recent_spans = _prune_columns(
        build_state_spans(
            versions, settings.as_of, since, hot=_detect_hot_customers(versions)
        ),
        columns,
    )
    merged = merge_spans(stored_spans, recent_spans, ["customer_id"])
    table.update(
        expand_days_for_write(merged, columns),
        replacing=merge_partitions,
        run_id=run_id,
        in_order=not fits_broadcast(merged),
    )


def _prune_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns that the table does not need. Spark cannot prune them when the spans are materialized first."""
    return df.drop(
        *(
            name
            for name in COLUMNS
            if name not in (*columns, LAYOUT.partition_by, *LAYOUT.cluster_by)
        )
    )


def _detect_hot_customers(versions: DataFrame) -> str | None:
    """Build the hot-key condition. The extra ID scan avoids a full shuffle, but is not worth it for small inputs."""
    return (
        None
        if fits_broadcast(versions)
        else build_hot_key_condition(versions, ["customer_id"])
    )


def _unpack_states(selected_versions: DataFrame) -> DataFrame:
    """Flatten the `version` struct and add the `is_active` and `is_trial` flags."""
    passthrough_columns = [
        name for name in selected_versions.columns if name != "version"
    ]
    return selected_versions.selectExpr(
        *passthrough_columns,
        *(
            f"version.{name}"
            for name in _TIE_BREAKERS
            if name not in passthrough_columns
        ),
        f"{one_of('version.status', PAYING_STATUSES)} AS is_active",
        "version.status = 'trialing' AS is_trial",
    )
