"""Streaming sink that maintains the attribution table from independent event and payment streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwise.models import attribution, staging
from termwise.models.derived import Models
from termwise.operators.joins import join_dimension
from termwise.operators.rows import union_by_name
from termwise.operators.spans import explode_days
from termwise.sources.scratch import materialize
from termwise.sources.tables import Table
from termwise.streaming.events import EVENT_LAYOUT
from termwise.streaming.sink import KeyedSink
from termwise.streaming.writes import (
    append,
    by_bucket,
    collect_distinct_dates,
    read_days,
    read_matching_keys,
)


class UserAttribution(KeyedSink):
    """Maintain one attribution row per customer, updating only the customers affected by each batch.

    Each row stores its attributed touches, and new touches are ranked against only those. Historical
    events are reread only for customers whose first purchase has changed, and only within its lookback
    window. Events and purchase versions are simply appended, since duplicates do not affect the result.
    """

    name = "live_user_attribution"
    reads = ("raw_events", "raw_transactions")
    keys = ("customer_id",)

    def apply(self, batch: Models) -> None:
        events_table = self.warehouse.table(f"{self.name}_events", EVENT_LAYOUT)
        touches_df = batch.touches_with_repeats
        customers_df, first_purchases_df = self._concerned(batch)
        existing_df = self.rows.fetch(customers_df)
        if existing_df is not None:
            existing_df = materialize(existing_df, "stored")
            attributed_touches_df = existing_df.selectExpr(
                "customer_id", "inline(chosen_touches)"
            ).where("event_timestamp IS NOT NULL")
            buyers_df = existing_df.select("customer_id", "first_purchase_ts").join(
                first_purchases_df, "customer_id"
            )
            touches_df = union_by_name(
                [
                    touches_df,
                    attributed_touches_df,
                    self._newly_in_reach(buyers_df, events_table),
                ]
            )
        append(events_table, batch.events_with_repeats)

        touch_columns = [name for name in touches_df.columns if name != "customer_id"]
        touch_structs = (
            F.struct(*(f"{touch_type}.{name}" for name in touch_columns))
            for touch_type in ("first", "trial", "purchase")
        )
        updated_df = attribution.select_attributed_touches(
            touches_df, first_purchases_df, self.settings.attribution_days
        ).select(
            *attribution.attribution_columns(),
            "first_purchase_ts",
            F.array(*touch_structs).alias("chosen_touches"),
        )
        self.rows.revise(existing_df, updated_df)

    def read(self) -> DataFrame:
        return self.rows.read().drop("first_purchase_ts", "chosen_touches")

    def _concerned(self, batch: Models) -> tuple[DataFrame, DataFrame]:
        """Store the batch's purchases, then return the affected customers and their current first purchases.

        Affected customers include the previous owner of any purchase that the batch updates.
        """
        purchases_table = self.memory("purchases", "transaction_id")
        owners_table = self.memory("owners", "customer_id")
        batch_purchases_df = materialize(batch.purchases, "statements")
        append(purchases_table, by_bucket(purchases_table, batch_purchases_df))
        append(
            owners_table,
            by_bucket(
                owners_table,
                batch_purchases_df.select("customer_id", "transaction_id").dropna(
                    subset="customer_id"
                ),
            ),
        )

        purchase_versions_df = read_matching_keys(purchases_table, batch_purchases_df)
        customer_ids_df = union_by_name(
            df.select("customer_id")
            for df in (batch.touches_with_repeats, purchase_versions_df)
        )
        customers_df = materialize(customer_ids_df.distinct(), "customers")
        purchases_df = staging.latest_statements(
            read_matching_keys(
                purchases_table, read_matching_keys(owners_table, customers_df)
            )
        )
        return customers_df, materialize(
            attribution.first_purchases(purchases_df), "purchases"
        )

    def _newly_in_reach(self, buyers_df: DataFrame, events_table: Table) -> DataFrame:
        """Return historical touches that may fall in the lookback window of a new or changed first purchase."""
        changed_buyers_df = buyers_df.where(
            "purchase_ts IS DISTINCT FROM first_purchase_ts"
        )
        # Add one day, since a daylight saving transition can extend the lookback window into another date.
        lookback_windows_df = changed_buyers_df.selectExpr(
            f"date_sub(purchase_date, {self.settings.attribution_days + 1}) AS first_date",
            "purchase_date AS last_date",
        )
        historical_events_df = read_days(
            events_table,
            "event_date",
            collect_distinct_dates(
                explode_days(lookback_windows_df.distinct()), "date"
            ),
        )
        return join_dimension(
            attribution.touches(historical_events_df),
            changed_buyers_df.select("customer_id"),
            ["customer_id"],
            "left_semi",
        )
