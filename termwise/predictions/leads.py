"""Point-in-time features and conversion labels for each customer's first trial."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwise.functions.columns import exprs
from termwise.functions.dates import MICROS_PER_DAY, MICROS_PER_HOUR
from termwise.operators.joins import join_dimension
from termwise.predictions.scorecard import log2_bucket, build_feature_column
from termwise.sources.scratch import materialize

_FEATURES = {
    "first_source": "first.utm_source",
    "first_medium": "first.utm_medium",
    "first_is_paid": "first.is_paid",
    "first_campaign_family": "substring_index(first.utm_campaign, '_', 1)",
    "trial_source": "trial.utm_source",
    "trial_medium": "trial.utm_medium",
    "trial_is_paid": "trial.is_paid",
    "trial_campaign_family": "substring_index(trial.utm_campaign, '_', 1)",
    "hours_to_trial": log2_bucket(
        f"(unix_micros(trial_ts) - unix_micros(first.event_timestamp)) / {MICROS_PER_HOUR}"
    ),
    "visits": "least(visits, 8)",
    "on_weekend": "weekday(trial.event_date) >= 5",
    "bought_before": "(first_payment <= trial_ts) IS TRUE",
}


def build_trial_features(
    entry_touches: DataFrame, touches: DataFrame, raw_transactions: DataFrame
) -> DataFrame:
    """Return each customer's first trial, with `trial_ts`, `trial_date` and the features (`traits`) as of its start.

    Prior purchases are read from the raw feed, because a later restatement can change their timestamps in staging.
    """
    trial_touches = entry_touches.where("trial IS NOT NULL").withColumn(
        "trial_ts", F.col("trial.event_timestamp")
    )
    trials = materialize(trial_touches, "started")
    trial_starts = trials.select("customer_id", "trial_ts")
    visit_counts = (
        join_dimension(
            touches.select("customer_id", "event_timestamp"),
            trial_starts,
            ["customer_id"],
        )
        .where("event_timestamp <= trial_ts")
        .groupBy("customer_id")
        .agg(F.expr("count(DISTINCT event_timestamp) AS visits"))
    )
    first_payments = (
        raw_transactions.where("lower(type) = 'purchase'")
        .groupBy("customer_id")
        .agg(F.expr("min(transaction_date) AS first_payment"))
    )
    return (
        trials.join(visit_counts, "customer_id")
        .join(first_payments, "customer_id", "left")
        .select(
            "customer_id",
            "trial_ts",
            F.expr("trial.event_date AS trial_date"),
            build_feature_column(_FEATURES),
        )
    )


def with_conversion(
    trials: DataFrame, purchases: DataFrame, window_days: int
) -> DataFrame:
    """Add the `converted` label: whether the customer purchased within `window_days` * 24 hours after `trial_ts`."""
    purchase_times = purchases.select("customer_id", "transaction_timestamp")
    delay_micros_sql = "unix_micros(transaction_timestamp) - unix_micros(trial_ts)"
    conversions = (
        join_dimension(
            purchase_times, trials.select("customer_id", "trial_ts"), ["customer_id"]
        )
        .groupBy("customer_id")
        .agg(
            *exprs(
                f"bool_or({delay_micros_sql} BETWEEN 0 AND {window_days * MICROS_PER_DAY}) AS converted"
            )
        )
    )
    return trials.join(conversions, "customer_id", "left").fillna(False, ["converted"])
