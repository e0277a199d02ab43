"""Customer lifecycle changes: churn, reactivations, upgrades, downgrades and billing cycles.

Each row is compared with the customer's preceding row, regardless of its age. An expired term
produces no row and so does not count as churn; only a cancellation does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwise.functions.columns import flag, one_of
from termwise.functions.money import subtract_money
from termwise.functions.status import LIVE_STATUSES
from termwise.models import end_of_day
from termwise.operators.spans import to_single_day_spans, explode_days

NAME = "subscriptions_eod_enriched"
CUSTOMER_CLASSES = ("new_customer", "returning_customer", "existing_customer")

# A customer has at most one span per day, so window partition size is bounded by the number of days.
CUSTOMER_WINDOW = "PARTITION BY customer_id ORDER BY first_date"

_LIFECYCLE_FLAGS = ("churn_flag", "reactivation_flag", "upgrade_flag", "downgrade_flag")


def with_lifecycle_changes(state_spans: DataFrame, reactivation_days: int) -> DataFrame:
    """Add the lifecycle changes on the first day of each state span. State is constant within a span.

    In addition to the columns of `enriched_days`, the result has `status_segment` (a zero-based index
    of the customer's intervals of unchanged status), `prev_plan_id`, `mrr_change`, `trial_start_flag`
    and `conversion_flag`. Spans may be single days, such as those read from the persisted table.
    """
    is_returning = f"prev_status = 'cancelled' AND {one_of('status', LIVE_STATUSES)}"
    return (
        state_spans.selectExpr(
            "*",
            *(
                f"lag({name}) OVER ({CUSTOMER_WINDOW}) AS prev_{name}"
                for name in ("status", "mrr", "plan_id")
            ),
            f"datediff(first_date, lag(last_date) OVER ({CUSTOMER_WINDOW})) AS days_since_prev",
        )
        .selectExpr(
            "*",
            f"count_if(status != prev_status) OVER ({CUSTOMER_WINDOW} ROWS UNBOUNDED PRECEDING) AS status_segment",
        )
        .selectExpr(
            "*",
            """CAST(dense_rank() OVER (PARTITION BY customer_id, status_segment ORDER BY current_term_start_date)
                    AS bigint) AS billing_cycle_number""",
            f"""IF(days_since_prev IS NULL, 'new_customer', IF({is_returning}, 'returning_customer', 'existing_customer'))
                AS customer_class""",
        )
        .withColumns(
            {
                "churn_flag": flag(
                    f"status = 'cancelled' AND {one_of('prev_status', LIVE_STATUSES)}"
                ),
                "reactivation_flag": flag(
                    f"{is_returning} AND days_since_prev <= {reactivation_days}"
                ),
                "upgrade_flag": flag("is_active AND mrr > prev_mrr"),
                "downgrade_flag": flag("0 < mrr AND mrr < prev_mrr"),
                **_movement_columns(),
            }
        )
    )


def enriched_days(changes: DataFrame) -> DataFrame:
    """Explode the output of `with_lifecycle_changes` into one row per customer and day."""
    return explode_days(changes).selectExpr(
        *(name for name in end_of_day.COLUMNS if name != "updated_at"),
        "billing_cycle_number",
        *(f"IF(date = first_date, {name}, 0) AS {name}" for name in _LIFECYCLE_FLAGS),
        "IF(date = first_date, customer_class, 'existing_customer') AS new_vs_returning_customer_flag",
        "IF(date = first_date, prev_status, status) AS prev_status",
        "IF(date = first_date, prev_mrr, mrr) AS prev_mrr",
    )


def days_to_change_spans(enriched: DataFrame) -> DataFrame:
    """Convert enriched days to single-day spans with the `with_lifecycle_changes` columns the KPIs need."""
    days = enriched.withColumnRenamed(
        "new_vs_returning_customer_flag", "customer_class"
    )
    return to_single_day_spans(days).withColumns(_movement_columns())


def build_status_intervals(changes: DataFrame) -> DataFrame:
    """Return one row per customer and interval of unchanged status, with its length and billing cycle count."""
    return changes.groupBy("customer_id", "status_segment").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.expr("sum(datediff(last_date, first_date) + 1) AS covered_days"),
        F.min_by("status", "first_date").alias("first_status"),
        F.max_by("status", "first_date").alias("last_status"),
        F.max("billing_cycle_number").alias("billing_cycles"),
    )


def _movement_columns() -> dict[str, Column]:
    return {
        "trial_start_flag": flag(
            "status = 'trialing' AND prev_status IS DISTINCT FROM status"
        ),
        "conversion_flag": flag("status = 'active' AND prev_status = 'trialing'"),
        "mrr_change": subtract_money(F.zeroifnull("mrr"), F.zeroifnull("prev_mrr")),
    }
