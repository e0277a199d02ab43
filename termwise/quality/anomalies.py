"""Anomaly detection for business metrics: drops and spikes in KPIs and feed volumes, and gaps in spend."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwise.functions.dates import local_date
from termwise.functions.money import MONEY, subtract_money
from termwise.operators.periods import fill_missing_periods
from termwise.operators.rows import union_by_name
from termwise.sources.feeds import LOADED_AT_COLUMNS, Feeds

MONITORED_KPIS = (
    "daily_active_subscriptions",
    "net_mrr_change",
    "churned_subscriptions",
)

# Tolerate floating-point error in the square root, so a value exactly on the threshold is not flagged.
_ROUNDING_TOLERANCE = 1e-14


def detect_kpi_anomalies(
    kpis: DataFrame, metrics: Sequence[str] = MONITORED_KPIS
) -> DataFrame:
    """Compare the selected daily KPIs with their same-weekday baselines."""
    return detect_weekday_anomalies(unpivot_metrics(kpis, metrics, "value"))


def detect_volume_anomalies(feeds: Feeds, as_of: date) -> DataFrame:
    """Compare each feed's row count per UTC day with its same-weekday baseline.

    Detects partial and duplicate loads, which a freshness check misses because one new row satisfies it.
    """
    loads = union_by_name(
        feeds[name].select(
            local_date(F.expr(loaded_at)).alias("day"), F.lit(name).alias("metric")
        )
        for name, loaded_at in LOADED_AT_COLUMNS.items()
    )
    counts = loads.where(f"day <= DATE '{as_of}'").groupBy("metric", "day").count()
    volumes = fill_missing_periods(counts, "day", as_of, ["metric"])
    findings = detect_weekday_anomalies(
        volumes.selectExpr("day AS date", "metric", f"CAST(count AS {MONEY}) AS value")
    )
    return findings.withColumnsRenamed(
        {"metric": "source_name", "value": "loaded_rows"}
    )


def unpivot_metrics(
    kpis: DataFrame, metrics: Sequence[str], value_column: str
) -> DataFrame:
    """Unpivot to one row per `date` and `metric`, with the value as an exact decimal in `value_column`."""
    decimal_kpis = kpis.selectExpr(
        "date", *(f"CAST({name} AS {MONEY}) AS {name}" for name in metrics)
    )
    return decimal_kpis.unpivot("date", list(metrics), "metric", value_column)


def detect_weekday_anomalies(
    df: DataFrame, *, weeks: int = 8, min_weeks: int = 4, deviations: float = 3
) -> DataFrame:
    """Compare the `value` of each `date` and `metric` with the same weekday in the preceding `weeks`.

    The `finding` is 'drop' or 'spike' if the value is more than `deviations` standard deviations from the
    baseline mean, and 'normal' otherwise. It is 'no_baseline' if fewer than `min_weeks` baseline days exist.
    """
    baseline_window = f"""(PARTITION BY metric, weekday(date) ORDER BY unix_date(date)
        RANGE BETWEEN {7 * weeks} PRECEDING AND 7 PRECEDING)"""
    threshold = f"{deviations}D * (1 + {_ROUNDING_TOLERANCE}D) * baseline_stddev"

    def compute_offset(value: Column) -> Column:
        """Subtract the first baseline value before casting to double, to preserve small differences in large totals."""
        return subtract_money(value, F.get("baseline", 0)).cast("double")

    return (
        df.selectExpr(
            "*",
            f"collect_list(value) OVER {baseline_window} AS baseline",
            f"double(sum(value) OVER {baseline_window}) AS baseline_total",
        )
        .withColumns(
            {
                "offsets": F.transform("baseline", compute_offset),
                "own_offset": compute_offset(F.col("value")),
            }
        )
        .withColumn("baseline_days", F.size("baseline"))
        .selectExpr("*", f"IF(baseline_days >= {min_weeks}, baseline_days, NULL) AS n")
        .selectExpr(
            "*", "aggregate(offsets, 0D, (total, x) -> total + x) / n AS mean_offset"
        )
        .selectExpr(
            "*",
            "baseline_total / n AS baseline_mean",
            "sqrt(aggregate(offsets, 0D, (total, x) -> total + pow(x - mean_offset, 2)) / (n - 1)) AS baseline_stddev",
        )
        .selectExpr(
            "date",
            "metric",
            "double(value) AS value",
            "baseline_days",
            "baseline_mean",
            "baseline_stddev",
            f"""CASE WHEN n IS NULL THEN 'no_baseline'
                     WHEN mean_offset - own_offset > {threshold} THEN 'drop'
                     WHEN own_offset - mean_offset > {threshold} THEN 'spike'
                     ELSE 'normal' END AS finding""",
        )
    )


def find_spend_gaps(spend: DataFrame, as_of: date) -> DataFrame:
    """Return ranges of consecutive days without spend, overall (scope 'all') and within each campaign's lifetime.

    Only an overall gap can still be open on `as_of`; a campaign with no further spend is treated as ended.
    """
    spending_days = (
        spend.where(f"cost > 0 AND spend_date <= DATE '{as_of}'")
        .selectExpr("spend_date", "explode(array(lower(campaign), NULL)) AS campaign")
        .distinct()
    )
    gap_end = (
        "date_sub(lead(spend_date) OVER (PARTITION BY campaign ORDER BY spend_date), 1)"
    )
    return (
        spending_days.selectExpr(
            "IF(campaign IS NULL, 'all', 'campaign') AS scope",
            "campaign",
            "date_add(spend_date, 1) AS first_day",
            f"coalesce({gap_end}, IF(campaign IS NULL, DATE '{as_of}', NULL)) AS last_day",
        )
        .where("first_day <= last_day")
        .selectExpr(
            "*",
            "datediff(last_day, first_day) + 1 AS days",
            f"last_day = DATE '{as_of}' AS is_open",
        )
    )
