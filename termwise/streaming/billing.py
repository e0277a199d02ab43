"""Streaming sinks for payments and subscription versions."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwise.models import end_of_day, snapshot, staging
from termwise.models.derived import Models
from termwise.operators.joins import semi_join
from termwise.operators.rows import deduplicate_by_key, union_by_name
from termwise.sources.scratch import materialize
from termwise.streaming.revisions import DailyMergeOnReadTable, MergeOnReadTable
from termwise.streaming.sink import KeyedSink
from termwise.streaming.writes import (
    append,
    by_bucket,
    read_matching_keys,
    filter_new_rows,
)


class Purchases(KeyedSink):
    """Upsert the latest purchase for each transaction ID. Late-arriving older versions are ignored."""

    name = "live_purchases"
    reads = ("raw_transactions",)
    keys = ("transaction_id",)

    def apply(self, batch: Models) -> None:
        purchase_versions_df = staging.purchases(
            batch.feeds["raw_transactions"], self.settings.timezone, keep_repeats=True
        )
        self.rows.merge(purchase_versions_df, staging.latest_statements)


class SubscriptionState(KeyedSink):
    """Upsert the latest version of each subscription, with its first term start and whether it ever had a trial."""

    name = "live_subscriptions"
    reads = ("raw_subscriptions",)
    keys = ("subscription_id",)

    def apply(self, batch: Models) -> None:
        versions_df = (
            batch.feeds["raw_subscriptions"]
            .where("subscription_id IS NOT NULL")
            .selectExpr(
                "*",
                "current_term_start AS first_term_start",
                "lower(status) <=> 'trialing' AS ever_trialing",
                "status AS status_as_sent",
            )
        )
        self.rows.merge(versions_df, self._newest)

    def read(self) -> DataFrame:
        return self.rows.read().drop("status_as_sent")

    @staticmethod
    def _newest(versions_df: DataFrame) -> DataFrame:
        """Return the latest version of each subscription.

        Ties are broken on the raw status, so it is stored alongside the normalized one.
        """
        latest_df = deduplicate_by_key(
            versions_df.withColumn("status", F.col("status_as_sent")),
            ["subscription_id"],
            snapshot.LATEST_VERSION_ORDER,
            over_all_rows={"first_term_start": "min", "ever_trialing": "bool_or"},
        )
        return latest_df.withColumn("status", F.lower("status"))


class EndOfDay(KeyedSink):
    """Maintain the end-of-day table with no lookback limit: a late version corrects every day it applies to.

    Version history is stored in a state table keyed by customer. A new version is ranked against only
    that customer's history, and only the days on which it takes precedence are written. This avoids
    scanning the large end-of-day table.
    """

    name = "live_eod_status"
    reads = ("raw_subscriptions",)
    keys = ("customer_id", "date")
    layout = end_of_day.LAYOUT

    @property
    def rows(self) -> MergeOnReadTable:
        return DailyMergeOnReadTable(self.table, "customer_id")

    def apply(self, batch: Models) -> None:
        state_table = self.memory("versions", "customer_id")
        versions_df = batch.subscriptions_with_repeats
        new_versions_df = materialize(
            filter_new_rows(versions_df, read_matching_keys(state_table, versions_df)),
            "versions",
        )
        as_of = self.settings.as_of
        last_loaded_date = (
            date.fromisoformat(self.table.partitions[-1])
            if self.table.partitions
            else None
        )

        span_dfs = []
        if last_loaded_date:
            recomputed_spans_df = end_of_day.build_state_spans(
                union_by_name(
                    [new_versions_df, read_matching_keys(state_table, new_versions_df)]
                ),
                last_loaded_date,
            )
            span_dfs.append(
                semi_join(
                    recomputed_spans_df,
                    new_versions_df.select(
                        *(
                            name
                            for name in new_versions_df.columns
                            if name in recomputed_spans_df.columns
                        )
                    ),
                )
            )
        if not last_loaded_date or last_loaded_date < as_of:
            # Dates not yet loaded need every customer's terms, not just those in this batch.
            all_versions_df = (
                union_by_name([new_versions_df, state_table.read()])
                if state_table.exists
                else new_versions_df
            )
            span_dfs.append(
                end_of_day.build_state_spans(
                    all_versions_df,
                    as_of,
                    since=last_loaded_date and last_loaded_date + timedelta(days=1),
                )
            )
        self.rows.put(end_of_day.expand_days_for_write(union_by_name(span_dfs)))
        # Update the state table last, so that a retry after a failure reprocesses these versions.
        append(state_table, by_bucket(state_table, new_versions_df))
