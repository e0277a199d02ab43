"""The daily KPI table: subscriptions, MRR change, trials, acquisition cost and lifetime value.

Each input is aggregated to one row per day before joining. This prevents join fan-out from inflating
spend and limits the final unpartitioned window to one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwise.functions.channels import is_paid_campaign
from termwise.functions.columns import exprs, one_of
from termwise.functions.status import LIVE_STATUSES
from termwise.operators.spans import FIRST_DAY_MASK, count_distinct_per_day

NAME = "subscription_metrics_daily"


def daily_subscription_activity(changes: DataFrame) -> DataFrame:
    """Compute subscription counts, MRR change and trials for each day on which any customer has a state.

    `changes` contains state spans as returned by `lifecycle.with_lifecycle_changes`.
    The conversion rate is a day's conversions divided by the same day's trial starts.
    """
    is_new = f"customer_class = 'new_customer' AND {one_of('status', LIVE_STATUSES)}"
    subscription_counts = count_distinct_per_day(
        changes,
        "subscription_id",
        {
            "daily_active_subscriptions": "IF(is_active, days, 0)",
            "new_subscriptions": f"IF({is_new}, {FIRST_DAY_MASK}, 0)",
            "churned_subscriptions": f"IF(churn_flag = 1, {FIRST_DAY_MASK}, 0)",
        },
    )
    changed_spans = changes.where(
        "status IS DISTINCT FROM prev_status OR mrr IS DISTINCT FROM prev_mrr"
    )
    movements = changed_spans.groupBy(F.expr("first_date AS date")).agg(
        *exprs(
            "sum(mrr_change) AS moved",
            "sum(trial_start_flag) AS started",
            "sum(conversion_flag) AS converted",
        )
    )
    return subscription_counts.join(movements, "date", "left").selectExpr(
        *subscription_counts.columns,
        "coalesce(moved, 0) AS net_mrr_change",
        "coalesce(started, 0) AS trial_starts",
        "coalesce(converted, 0) AS trial_to_paid_conversions",
        "try_divide(converted, started) AS trial_to_paid_conversion_rate",
    )


def acquisition_cost(spend: DataFrame, acquisitions: DataFrame) -> DataFrame:
    """Compute spend, new customers (by first touch) and CAC for each day with spend or new customers.

    Days without spend data have null spend rather than 0, so a missing feed is not reported as zero CAC.
    """
    daily_spend = (
        spend.where("spend_date IS NOT NULL")
        .withColumn("is_paid", is_paid_campaign("campaign"))
        .groupBy(F.expr("spend_date AS date"))
        .agg(
            *exprs(
                "sum(cost) AS total_spend", "sum(IF(is_paid, cost, 0)) AS paid_spend"
            )
        )
    )
    daily_acquisitions = (
        acquisitions.groupBy(F.expr("first_touch_date AS date"))
        .agg(
            *exprs(
                "count(customer_id) AS new_customers",
                "count(customer_id) FILTER (WHERE first_touch_is_paid) AS paid_new_customers",
            )
        )
        .where("date IS NOT NULL")
    )
    return daily_spend.join(daily_acquisitions, "date", "full").selectExpr(
        "*",
        "try_divide(total_spend, new_customers) AS cac_blended",
        "try_divide(paid_spend, paid_new_customers) AS cac_paid_only",
    )


def daily_kpis(
    changes: DataFrame, spend: DataFrame, acquisitions: DataFrame, window_rows: int
) -> DataFrame:
    """Combine subscription activity with acquisition cost, rolling ARPU and churn, and lifetime value.

    Rolling metrics cover the last `window_rows` rows, which is that many days unless the dates have gaps.
    """
    rolling_window = f"OVER (ORDER BY date ROWS {window_rows - 1} PRECEDING)"

    def per_active_subscription(column: str) -> str:
        return f"try_divide(CAST(sum({column}) {rolling_window} AS double), avg(daily_active_subscriptions) {rolling_window})"

    return (
        daily_subscription_activity(changes)
        .join(acquisition_cost(spend, acquisitions), "date", "left")
        .selectExpr(
            "*",
            f"{per_active_subscription('net_mrr_change')} AS arpu_30d",
            f"{per_active_subscription('churned_subscriptions')} AS churn_rate_30d",
        )
        .selectExpr("*", "try_divide(arpu_30d, churn_rate_30d) AS ltv_estimate")
    )
