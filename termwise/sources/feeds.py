"""Schemas and readers for the raw input feeds."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from termwise.functions.columns import literal
from termwise.functions.dates import end_of_utc_day
from termwise.functions.money import MONEY
from termwise.operators.rows import union_by_name
from termwise.operators.skew import build_hot_key_condition
from termwise.sources.intake import build_cast_expressions

_SUBSCRIPTION_SCHEMA = f"""subscription_id string, customer_id string, plan_id string, status string,
    current_term_start timestamp, current_term_end timestamp, mrr {MONEY}, updated_at timestamp"""

SCHEMAS = {
    "raw_events": """event_timestamp timestamp, user_id string, event_name string,
        utm_source string, utm_medium string, utm_campaign string""",
    "raw_subscriptions": _SUBSCRIPTION_SCHEMA,
    "raw_transactions": f"""transaction_id string, customer_id string, transaction_date timestamp,
        amount {MONEY}, type string""",
    "raw_marketing_spend": f"date date, campaign string, cost {MONEY}, clicks bigint, impressions bigint",
    "subscription_exports": f"exported_at timestamp, {_SUBSCRIPTION_SCHEMA}",
    "raw_customers": "customer_id string, signup_date date, acquisition_channel string, country string",
    "raw_subscription_events": """event_id string, customer_id string, event_timestamp timestamp,
        event_type string, plan_id string, mrr_delta_usd int, mrr_after_event_usd int""",
    "raw_channel_spend": "spend_date date, channel string, spend_usd int",
    "raw_trial_signups": """signup_id bigint, customer_id string, started_at timestamp,
        device_fingerprint string, payment_fingerprint string, ip_address string""",
    "trial_abuse_reviews": "signup_id bigint, reviewed_at timestamp, is_abuse boolean",
    "raw_support_tickets": """ticket_id bigint, customer_id string, opened_at timestamp, first_reply_at timestamp,
        resolved_at timestamp, priority string, topic string, updated_at timestamp""",
    "raw_sales_opportunities": f"""opportunity_id bigint, customer_id string, owner string, stage string,
        amount {MONEY}, changed_at timestamp""",
}

# SQL expression for a row's load timestamp in each continuously loaded feed.
LOADED_AT_COLUMNS = {
    "raw_events": "event_timestamp",
    "raw_subscriptions": "updated_at",
    "raw_transactions": "transaction_date",
    "raw_marketing_spend": "timestamp_seconds(unix_date(date) * 86400L)",
}
# Load timestamps for the sales and support areas, which are built separately from the core models.
AREA_LOADED_AT_COLUMNS = {
    "raw_support_tickets": "updated_at",
    "raw_sales_opportunities": "changed_at",
}

_DATABASE_PREFIX = "database:"


@cache
def feed_schema(name: str) -> StructType:
    """Return the declared schema of a feed."""
    return StructType.fromDDL(SCHEMAS[name])


def _raise_no_location(feed: str) -> str:
    raise ValueError(
        f"{feed} is in neither a folder nor a database, so other sessions cannot read it"
    )


@dataclass(frozen=True)
class Feeds:
    """Raw tables accessed by name, e.g. `feeds["raw_events"]`, and cast to their declared schemas (see `intake`).

    Attributes:
        origin: Identifies the data source, so a resumed run can recognise its input.
        query: Returns a SQL query that any session can use to read a feed.
    """

    load: Callable[[str], DataFrame]
    origin: str = ""
    query: Callable[[str], str] = _raise_no_location

    def __getitem__(self, name: str) -> DataFrame:
        return self.load(name)

    @classmethod
    def open(cls, spark: SparkSession, source: str) -> Feeds:
        """Open the feeds at `source`, which is either "database:<name>" or a folder path."""
        if source.startswith(_DATABASE_PREFIX):
            return cls.from_catalog(spark, source.removeprefix(_DATABASE_PREFIX))
        return cls.from_folder(spark, source)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Feeds:
        """Read feeds from Parquet files or folders named `<folder>/<feed>.parquet`."""

        @cache
        def infer_schema(name: str) -> StructType:
            return spark.read.parquet(f"{folder}/{name}.parquet").schema

        return cls._typed(
            lambda name: spark.read.schema(infer_schema(name)).parquet(
                f"{folder}/{name}.parquet"
            ),
            folder,
            lambda name: f"parquet.`{folder}/{name}.parquet`",
        )

    @classmethod
    def from_catalog(
        cls, spark: SparkSession, database: str, tables: Mapping[str, str] | None = None
    ) -> Feeds:
        """Read feeds from a database. `tables` maps feed names to table names where they differ."""

        def qualify_table_name(name: str) -> str:
            return f"{database}.{(tables or {}).get(name, name)}"

        return cls._typed(
            lambda name: spark.table(qualify_table_name(name)),
            f"{_DATABASE_PREFIX}{database}{tables or ''}",
            qualify_table_name,
        )

    @classmethod
    def from_frames(cls, **frames: DataFrame) -> Feeds:
        """Create feeds from DataFrames keyed by feed name."""
        return cls._typed(frames.__getitem__, "", _raise_no_location)

    @classmethod
    def _typed(
        cls,
        read: Callable[[str], DataFrame],
        origin: str,
        get_relation: Callable[[str], str],
    ) -> Feeds:
        def load(name: str) -> DataFrame:
            raw_df = read(name)
            return raw_df.selectExpr(
                *build_cast_expressions(raw_df.schema, feed_schema(name))
            )

        def build_query(name: str) -> str:
            return f"SELECT {', '.join(build_cast_expressions(read(name).schema, feed_schema(name)))} FROM {get_relation(name)}"

        return cls(load, origin, build_query)

    def where(self, **conditions: str) -> Feeds:
        """Return a copy with each named feed filtered by its SQL condition."""
        return Feeds(
            lambda name: (
                self[name].where(conditions[name]) if name in conditions else self[name]
            ),
            f"{self.origin} where {conditions}",
            lambda name: f"SELECT * FROM ({self.query(name)}) WHERE {conditions.get(name, 'true')}",
        )

    def loaded_by(self, day: date) -> Feeds:
        """Return the feeds as of the end of a UTC day. Rows with a null load timestamp are excluded."""
        cutoff = literal(end_of_utc_day(day))
        return self.where(
            **{
                name: f"{loaded_at} < {cutoff}"
                for name, loaded_at in LOADED_AT_COLUMNS.items()
            }
        )

    def hot_customers(self, *names: str) -> str:
        """Return a SQL predicate matching hot `customer_id` keys, which have too many rows for one task.

        Reads only the ID column of the named feeds.
        """
        customer_ids = (
            self[name].withColumnRenamed("user_id", "customer_id").select("customer_id")
            for name in names
        )
        return build_hot_key_condition(union_by_name(customer_ids), ["customer_id"])
