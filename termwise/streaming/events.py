"""Streaming sinks for product events."""

from __future__ import annotations

from pyspark.sql import functions as F

from termwise.functions.dates import hour_start
from termwise.marts.product import compute_hourly_funnel
from termwise.models import attribution, staging
from termwise.models.derived import Models
from termwise.sources.tables import UNPARTITIONED, Layout
from termwise.streaming.sink import Sink
from termwise.streaming.writes import append_new_rows, collect_distinct_dates, read_days

EVENT_LAYOUT = Layout.monthly("event_date", "event_date", "user_id")


class StagedEvents(Sink):
    """Append each distinct cleaned event exactly once, even if it arrives late or is redelivered."""

    name = "live_events"
    reads = ("raw_events",)
    layout = EVENT_LAYOUT

    def apply(self, batch: Models) -> None:
        append_new_rows(self.table, batch.events_with_repeats, "event_date")


class HourlyFunnel(Sink):
    """Maintain exact counts of events, funnel steps and users per UTC hour and channel group.

    Distinct user counts are not additive, so each hour affected by a batch is recomputed from the
    stored events. The output has only two rows per hour and is overwritten in full.
    """

    name = "live_hourly_funnel"
    reads = ("raw_events",)
    layout = UNPARTITIONED

    def apply(self, batch: Models) -> None:
        events_df = staging.events(batch.feeds["raw_events"], "UTC", keep_repeats=True)
        event_dates = collect_distinct_dates(events_df, "event_date")
        events_table = self.warehouse.table(f"{self.name}_events", EVENT_LAYOUT)
        append_new_rows(events_table, events_df, "event_date", event_dates)

        hour_col = hour_start("event_timestamp").alias("hour_start")
        # Small enough to broadcast: at most one row per calendar hour.
        affected_hours_df = F.broadcast(events_df.select(hour_col).distinct())
        affected_events_df = (
            read_days(events_table, "event_date", event_dates)
            .select("*", hour_col)
            .join(affected_hours_df, "hour_start", "left_semi")
        )
        counts_df = compute_hourly_funnel(attribution.touches(affected_events_df))
        if self.table.exists:
            counts_df = counts_df.unionByName(
                self.table.read().join(affected_hours_df, "hour_start", "left_anti")
            )
        self.table.replace(counts_df)
