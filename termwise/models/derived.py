"""All core models as lazy DataFrames over the raw feeds."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from termwise.models import (
    attribution,
    end_of_day,
    lifecycle,
    metrics,
    snapshot,
    staging,
)
from termwise.settings import Settings
from termwise.sources.feeds import Feeds


@dataclass(frozen=True)
class Models:
    """Lazily evaluated input models for reports. Nothing is computed or persisted until a result is used."""

    feeds: Feeds
    settings: Settings

    @classmethod
    def open(cls, spark: SparkSession, source: str, settings: Settings) -> Models:
        """Create the models from a directory of Parquet feeds or from the tables in "database:<name>"."""
        return cls(Feeds.open(spark, source), settings)

    def months_back(self, months: int) -> Models:
        """Return the models as of an earlier month end, using only the rows loaded by then."""
        prior_settings = self.settings.months_back(months)
        return Models(self.feeds.loaded_by(prior_settings.as_of), prior_settings)

    @cached_property
    def subscriptions(self) -> DataFrame:
        """Deduplicated subscription versions."""
        return staging.subscriptions(
            self.feeds["raw_subscriptions"], self.settings.timezone
        )

    @cached_property
    def subscriptions_with_repeats(self) -> DataFrame:
        """Subscription versions without deduplication, for consumers unaffected by duplicates."""
        return staging.subscriptions(
            self.feeds["raw_subscriptions"], self.settings.timezone, keep_repeats=True
        )

    @cached_property
    def newest_versions(self) -> DataFrame:
        """The latest raw record for each subscription."""
        return snapshot.newest_versions(self.feeds["raw_subscriptions"])

    @cached_property
    def purchases(self) -> DataFrame:
        """Purchases deduplicated by transaction ID."""
        return staging.purchases(self.feeds["raw_transactions"], self.settings.timezone)

    @cached_property
    def payments(self) -> DataFrame:
        """Purchases, refunds, chargebacks and failed payments."""
        return staging.payments(self.feeds["raw_transactions"], self.settings.timezone)

    @cached_property
    def first_purchases(self) -> DataFrame:
        """The timestamp and date of each customer's first purchase."""
        return attribution.first_purchases(self.purchases)

    @cached_property
    def spend(self) -> DataFrame:
        """Marketing spend per day and campaign."""
        return staging.spend(self.feeds["raw_marketing_spend"])

    @cached_property
    def events(self) -> DataFrame:
        """Deduplicated product events."""
        return staging.events(self.feeds["raw_events"], self.settings.timezone)

    @cached_property
    def events_with_repeats(self) -> DataFrame:
        """Product events without deduplication, for consumers unaffected by duplicates."""
        return staging.events(
            self.feeds["raw_events"], self.settings.timezone, keep_repeats=True
        )

    @cached_property
    def customers(self) -> DataFrame:
        """One row per customer in the manually maintained customer list."""
        return staging.customers(self.feeds["raw_customers"])

    @cached_property
    def touches(self) -> DataFrame:
        """Marketing touches from deduplicated events."""
        return attribution.touches(self.events)

    @cached_property
    def touches_with_repeats(self) -> DataFrame:
        """Marketing touches without deduplication, for consumers unaffected by duplicates."""
        return attribution.touches(self.events_with_repeats)

    @cached_property
    def states(self) -> DataFrame:
        """Each customer's end-of-day state, as date spans."""
        return end_of_day.build_state_spans(
            self.subscriptions_with_repeats, self.settings.as_of
        )

    @cached_property
    def current_states(self) -> DataFrame:
        """Each customer's state on the as-of date."""
        return end_of_day.get_state_on_date(
            self.subscriptions_with_repeats, self.settings.as_of
        )

    @cached_property
    def changes(self) -> DataFrame:
        """State spans with their lifecycle changes."""
        return lifecycle.with_lifecycle_changes(
            self.states, self.settings.reactivation_days
        )

    @cached_property
    def customer_days(self) -> DataFrame:
        """The end-of-day table."""
        return end_of_day.customer_days(self.states)

    @cached_property
    def enriched_days(self) -> DataFrame:
        """The end-of-day table with lifecycle flags."""
        return lifecycle.enriched_days(self.changes)

    @cached_property
    def acquisitions(self) -> DataFrame:
        """The date and channel of each customer's first touch."""
        return attribution.acquisitions(self.touches_with_repeats)

    @cached_property
    def entry_touches(self) -> DataFrame:
        """Each known customer's first and trial touch."""
        return attribution.entry_touches(self.touches_with_repeats)

    @cached_property
    def purchase_candidates(self) -> DataFrame:
        """The touches in the lookback window before each customer's first purchase."""
        lookback_days = self.settings.attribution_days
        return attribution.purchase_candidates(
            self.touches_with_repeats, self.first_purchases, lookback_days
        )

    @cached_property
    def user_attribution(self) -> DataFrame:
        """The attribution table."""
        return attribution.user_attribution(
            self.touches_with_repeats, self.purchases, self.settings.attribution_days
        )

    @cached_property
    def daily_kpis(self) -> DataFrame:
        """The daily KPI table."""
        return metrics.daily_kpis(
            self.changes, self.spend, self.acquisitions, self.settings.ltv_window_days
        )
