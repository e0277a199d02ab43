"""Row and DataFrame builders for tests. All ids, addresses and fingerprints in the tests are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from termwise import Feeds, Models, Settings
from termwise.sources.feeds import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(38,9)": pa.decimal128(38, 9),
}


def at(day_number: int | None, hours: float = 0, micros: int = 0) -> datetime | None:
    """Return a UTC timestamp for the given day number. Day 1 is Monday, 1 January 2024."""
    if day_number is None:
        return None
    return datetime(2023, 12, 31, tzinfo=UTC) + timedelta(
        days=day_number, hours=hours, microseconds=micros
    )


def day(day_number: int) -> date:
    return at(day_number).date()


def version(
    start,
    end,
    status="active",
    mrr=10,
    *,
    customer="c",
    subscription="s",
    plan="basic",
    updated=0,
) -> dict:
    """Build a raw subscription row, with timestamps given as day numbers."""
    return {
        "subscription_id": subscription,
        "customer_id": customer,
        "plan_id": plan,
        "status": status,
        "current_term_start": at(start),
        "current_term_end": at(end),
        "mrr": _to_decimal(mrr),
        "updated_at": at(updated),
    }


def event(
    timestamp, name="signup", source=None, medium=None, campaign=None, *, user="c"
) -> dict:
    return {
        "event_timestamp": timestamp,
        "user_id": user,
        "event_name": name,
        "utm_source": source,
        "utm_medium": medium,
        "utm_campaign": campaign,
    }


def payment(
    timestamp, amount=10, kind="purchase", *, customer="c", transaction="t"
) -> dict:
    return {
        "transaction_id": transaction,
        "customer_id": customer,
        "transaction_date": timestamp,
        "amount": _to_decimal(amount),
        "type": kind,
    }


def spend(day_number, cost, campaign="brand", clicks=1, impressions=1) -> dict:
    return {
        "date": day(day_number),
        "campaign": campaign,
        "cost": _to_decimal(cost),
        "clicks": clicks,
        "impressions": impressions,
    }


def signup(
    signup_id, customer, timestamp, device=None, card=None, address=None
) -> dict:
    return {
        "signup_id": signup_id,
        "customer_id": customer,
        "started_at": timestamp,
        "device_fingerprint": device,
        "payment_fingerprint": card,
        "ip_address": address,
    }


def table(schema: str, records: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or dicts and a DDL schema such as "id string, day date"."""
    columns = dict(column.split() for column in " ".join(schema.split()).split(", "))
    dicts = [
        record if isinstance(record, dict) else dict(zip(columns, record, strict=True))
        for record in records
    ]
    return pa.Table.from_pylist(
        dicts, pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    )


def make_df(
    spark: SparkSession, schema: str, records: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(table(schema, records))


def feeds(spark: SparkSession, **records: list[dict]) -> Feeds:
    """Build in-memory feeds from the given rows. Omitted feeds are empty."""
    return Feeds(lambda name: make_df(spark, SCHEMAS[name], records.get(name, [])))


def make_models(spark: SparkSession, as_of: int = 400, **records: list[dict]) -> Models:
    return Models(feeds(spark, **records), Settings(day(as_of)))


def write_feeds(data_dir: Path, **records: list[dict]) -> str:
    """Write the given rows as Parquet feeds and return the directory path. Omitted feeds are empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            table(schema, records.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    records = df.selectExpr(*columns or "*").toArrow().to_pylist()
    return sort_records(tuple(record.values()) for record in records)


def sort_records(records: Iterable[tuple]) -> list[tuple]:
    return sorted(
        records, key=lambda record: [(value is not None, value) for value in record]
    )


def _to_decimal(amount) -> Decimal | None:
    return None if amount is None else Decimal(amount)
