"""Payment marts: net revenue after refunds and chargebacks, and failed payment recovery."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from termwise.functions.columns import exprs
from termwise.functions.dates import month_start


def net_revenue(payments: DataFrame, as_of: date) -> DataFrame:
    """Compute monthly purchase revenue net of refunds and chargebacks, which may be recorded with either sign."""
    return (
        payments.where(
            f"type IN ('purchase', 'refund', 'chargeback') AND transaction_date <= DATE '{as_of}'"
        )
        .groupBy(month_start("transaction_date").alias("month"))
        .agg(
            *exprs(
                "count_if(type = 'purchase') AS purchases",
                "count_if(type = 'refund') AS refunds",
                "count_if(type = 'chargeback') AS chargebacks",
                "coalesce(sum(amount) FILTER (WHERE type = 'purchase'), 0) AS gross_revenue",
                "coalesce(sum(abs(amount)) FILTER (WHERE type = 'refund'), 0) AS refunded",
                "coalesce(sum(abs(amount)) FILTER (WHERE type = 'chargeback'), 0) AS charged_back",
                "coalesce(sum(IF(type = 'purchase', amount, -abs(amount))), 0) AS net_revenue",
            )
        )
        .selectExpr(
            "*",
            "try_divide(refunds, purchases) AS refund_rate",
            "try_divide(chargebacks, purchases) AS chargeback_rate",
        )
    )


def compute_payment_recovery(
    payments: DataFrame, as_of: date, grace_days: int = 14
) -> DataFrame:
    """Summarize the recovery outcomes of failed payments by month.

    A case is a customer-day with a failed payment. It is recovered if a purchase occurs on that day or
    within `grace_days`, pending while the grace period is still open, and lost otherwise.
    """
    # The window runs over one row per customer and day, so its partition size is bounded by the date range.
    next_paid_date_sql = (
        "min(IF(paid, date, NULL)) OVER (PARTITION BY customer_id ORDER BY date DESC)"
    )
    cases = (
        payments.where(
            f"customer_id IS NOT NULL AND transaction_date <= DATE '{as_of}'"
        )
        .where("type IN ('purchase', 'failed')")
        .groupBy(*exprs("customer_id", "transaction_date AS date"))
        .agg(
            *exprs(
                "bool_or(type = 'purchase') AS paid",
                "bool_or(type = 'failed') AS failed",
                "coalesce(sum(amount) FILTER (WHERE type = 'failed'), 0) AS amount",
            )
        )
        .selectExpr("*", f"datediff({next_paid_date_sql}, date) AS delay")
        .where("failed")
        .selectExpr(
            "*",
            f"""CASE WHEN delay <= {grace_days} THEN 'recovered'
                     WHEN datediff(DATE '{as_of}', date) < {grace_days} THEN 'pending'
                     ELSE 'lost' END AS outcome""",
        )
    )
    return cases.groupBy(month_start("date").alias("month")).agg(
        *exprs(
            "count(*) AS cases",
            *(
                f"count_if(outcome = '{outcome}') AS {outcome}"
                for outcome in ("recovered", "pending", "lost")
            ),
            "sum(amount) AS failed_amount",
            "sum(IF(outcome = 'lost', amount, 0)) AS lost_amount",
            "avg(delay) FILTER (WHERE outcome = 'recovered') AS mean_days_to_recover",
        )
    )
