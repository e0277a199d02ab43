"""Attribute first visits, trials and first purchases to marketing touches.

Each rule is a struct sort key that is greater for the preferred touch, so selecting a touch is a
`max` that Spark partially aggregates before the shuffle. Duplicate touches do not affect the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from termwise.functions.channels import channel_group, is_paid_traffic
from termwise.functions.columns import exprs, flag
from termwise.functions.dates import MICROS_PER_DAY
from termwise.operators.joins import join_dimension, prefilter_by_bitmap
from termwise.operators.sizing import fits_broadcast
from termwise.sources.scratch import materialize

MODEL_NAME = "fact_user_attribution"

# Columns that break ties between equally ranked touches.
TIE_BREAKERS = "utm_campaign, event_name, utm_source, utm_medium"
# First and trial touches: prefer the earliest, then paid over organic.
_FIRST_TOUCH_ORDER = f"struct(-unix_micros(event_timestamp) AS earliness, is_paid, {TIE_BREAKERS}, event_timestamp, event_date)"
_ENTRY_TOUCH_AGGS = (
    f"max({_FIRST_TOUCH_ORDER}) AS first",
    f"max({_FIRST_TOUCH_ORDER}) FILTER (WHERE event_name = 'start_trial' AND customer_id IS NOT NULL) AS trial",
)
# Whether a customer's first touch is paid, as an aggregate expression that avoids building a struct.
FIRST_TOUCH_IS_PAID = (
    "min(event_timestamp) FILTER (WHERE is_paid) <=> min(event_timestamp)"
)
# Purchase touches: prefer those on the purchase date, then paid, then the latest.
_PURCHASE_TOUCH_ORDER = (
    f"struct(is_same_day, is_paid, event_timestamp, {TIE_BREAKERS}, event_date)"
)


def touches(events: DataFrame) -> DataFrame:
    """Convert staged events to marketing touches, using `user_id` as the customer ID."""
    return events.selectExpr(
        "user_id AS customer_id",
        "event_timestamp",
        "event_date",
        "event_name",
        "utm_source",
        "utm_medium",
        "utm_campaign",
    ).withColumn("is_paid", is_paid_traffic("utm_source", "utm_medium", "utm_campaign"))


def first_purchases(purchases: DataFrame) -> DataFrame:
    """Return each known customer's first purchase timestamp (`purchase_ts`) and reporting date (`purchase_date`)."""
    return (
        purchases.where("customer_id IS NOT NULL AND transaction_timestamp IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            *exprs(
                "min(transaction_timestamp) AS purchase_ts",
                "min_by(transaction_date, transaction_timestamp) AS purchase_date",
            )
        )
    )


def within_lookback(days: int) -> str:
    """Return a SQL predicate for touches in the `days` * 24 hours up to `purchase_ts`, both bounds inclusive."""
    return f"unix_micros(purchase_ts) - unix_micros(event_timestamp) BETWEEN 0 AND {days * MICROS_PER_DAY}"


def join_first_purchase(
    touch_log: DataFrame, buyers: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join touches to their customer's `first_purchases` row and add a 0/1 `is_same_day` flag."""
    return join_dimension(touch_log, buyers, ["customer_id"], how).withColumn(
        "is_same_day", flag("event_date = purchase_date")
    )


def purchase_candidates(
    touch_log: DataFrame, buyers: DataFrame, lookback_days: int
) -> DataFrame:
    """Return the distinct touches eligible for first-purchase attribution."""
    eligible_touches = join_first_purchase(touch_log, buyers).where(
        within_lookback(lookback_days)
    )
    return eligible_touches.drop("purchase_date").distinct()


def entry_touches(touch_log: DataFrame) -> DataFrame:
    """Return each known customer's `first` and `trial` touch as structs, for reports that need no purchase touch."""
    return (
        touch_log.where("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(*exprs(*_ENTRY_TOUCH_AGGS))
    )


def select_attributed_touches(
    touch_log: DataFrame,
    buyers: DataFrame,
    lookback_days: int,
    *,
    clustered: bool = False,
) -> DataFrame:
    """Select each customer's `first`, `trial` and `purchase` touch as structs, along with `first_purchase_ts`.

    By default, all three are computed in a single pass. Anonymous touches are grouped under a null
    customer ID, which has only a first touch.

    Set `clustered` when the touches are cheap to rescan and each customer's rows are colocated in one task.
    Only touches near a first purchase are then shuffled; the rest are aggregated map-side.
    """
    if clustered and not fits_broadcast(touch_log):
        buyers = materialize(buyers, "buyers")
        purchase_touches = (
            join_first_purchase(
                _prefilter_lookback_touches(touch_log, buyers, lookback_days), buyers
            )
            .where(within_lookback(lookback_days))
            .groupBy("customer_id")
            .agg(*exprs(f"max({_PURCHASE_TOUCH_ORDER}) AS purchase"))
        )
        return (
            touch_log.groupBy("customer_id")
            .agg(*exprs(*_ENTRY_TOUCH_AGGS))
            .join(purchase_touches, "customer_id", "left")
            .join(
                buyers.selectExpr("customer_id", "purchase_ts AS first_purchase_ts"),
                "customer_id",
                "left",
            )
        )
    return (
        join_first_purchase(touch_log, buyers, "left")
        .groupBy("customer_id")
        .agg(
            *exprs(
                *_ENTRY_TOUCH_AGGS,
                f"max({_PURCHASE_TOUCH_ORDER}) FILTER (WHERE {within_lookback(lookback_days)}) AS purchase",
                "max(purchase_ts) AS first_purchase_ts",
            )
        )
    )


def attribution_columns() -> list[Column]:
    """Return the attribution table's columns, to be selected from the result of `select_attributed_touches`."""

    def build_touch_exprs(touch: str, prefix: str) -> list[str]:
        utm_exprs = [
            f"{touch}.utm_{tag} AS {prefix}_{tag}"
            for tag in ("source", "medium", "campaign")
        ]
        return [*utm_exprs, f"{touch}.is_paid AS {prefix}_is_paid"]

    return [
        *exprs(
            "customer_id",
            "first.event_timestamp AS first_touch_ts",
            "first.event_date AS first_touch_date",
            *build_touch_exprs("first", "first_touch"),
            "trial.event_timestamp AS trial_start_ts",
            "trial.event_date AS trial_start_date",
            *build_touch_exprs("trial", "trial"),
            "IF(purchase IS NULL, NULL, first_purchase_ts) AS purchase_ts",
            "purchase.event_timestamp AS purchase_touch_ts",
            "purchase.event_date AS purchase_touch_date",
            *build_touch_exprs("purchase", "purchase"),
        ),
        channel_group("first.is_paid").alias("first_touch_channel_group"),
        channel_group("trial.is_paid").alias("trial_channel_group"),
        channel_group("purchase.is_paid").alias("purchase_channel_group"),
    ]


def user_attribution(
    touch_log: DataFrame,
    purchases: DataFrame,
    lookback_days: int,
    *,
    clustered: bool = False,
) -> DataFrame:
    """Return one row per customer with events, holding their first, trial and purchase touches and channel groups."""
    attributed = select_attributed_touches(
        touch_log, first_purchases(purchases), lookback_days, clustered=clustered
    )
    return attributed.select(*attribution_columns())


def acquisitions(touch_log: DataFrame) -> DataFrame:
    """Return the date and channel of each customer's first touch, consistent with `user_attribution`.

    Omitting the UTM tags keeps the aggregation buffer fixed-size, which avoids a sort-based aggregate.
    """
    return (
        touch_log.groupBy("customer_id")
        .agg(
            *exprs(
                "min_by(event_date, event_timestamp) AS first_touch_date",
                f"{FIRST_TOUCH_IS_PAID} AS first_touch_is_paid",
            )
        )
        .withColumn("first_touch_channel_group", channel_group("first_touch_is_paid"))
    )


def _prefilter_lookback_touches(
    touch_log: DataFrame, buyers: DataFrame, lookback_days: int
) -> DataFrame:
    """Return a superset of the touches in a first purchase's lookback window, without shuffling the touches."""
    lookback_micros = lookback_days * MICROS_PER_DAY
    period_micros = (lookback_days + 1) * MICROS_PER_DAY
    periods_sql = f"sequence((unix_micros(purchase_ts) - {lookback_micros}) DIV {period_micros}, unix_micros(purchase_ts) DIV {period_micros})"
    touches_with_period = touch_log.selectExpr(
        "*", f"unix_micros(event_timestamp) DIV {period_micros} AS _period"
    )
    filter_keys = buyers.selectExpr("customer_id", f"explode({periods_sql}) AS _period")
    return prefilter_by_bitmap(touches_with_period, filter_keys).drop("_period")
