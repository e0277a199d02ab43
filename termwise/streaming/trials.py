"""Streaming sink for trial signup abuse alerts."""

from __future__ import annotations

from termwise.abuse import signals
from termwise.models.derived import Models
from termwise.operators.rows import union_by_name
from termwise.sources.scratch import materialize
from termwise.streaming.sink import KeyedSink
from termwise.streaming.writes import (
    append,
    by_bucket,
    read_matching_keys,
    filter_new_rows,
)


class TrialVelocity(KeyedSink):
    """Flag sessions in which multiple customers started trials on the same device.

    A late signup can extend a session or merge two sessions, so a device's alerts are recomputed
    whenever a batch contains a new signup from that device.
    """

    name = "live_trial_velocity"
    reads = ("raw_trial_signups",)
    keys = ("device_fingerprint", "session_start")

    def apply(self, batch: Models) -> None:
        state_table = self.memory("signups", "device_fingerprint")
        signups_df = signals.get_device_signups(batch.feeds["raw_trial_signups"])
        new_signups_df = materialize(
            filter_new_rows(signups_df, read_matching_keys(state_table, signups_df)),
            "signups",
        )
        alerts_df = signals.find_device_bursts(
            union_by_name(
                [new_signups_df, read_matching_keys(state_table, new_signups_df)]
            )
        )
        self.rows.revise(
            self.rows.fetch(new_signups_df.select("device_fingerprint")), alerts_df
        )
        # Update the state table last, so that a retry after a failure reprocesses these signups.
        append(state_table, by_bucket(state_table, new_signups_df))
