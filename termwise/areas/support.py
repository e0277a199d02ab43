"""Support ticket SLA compliance, daily backlog and issue drivers. All dates are UTC."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwise.functions.columns import exprs, literal, one_of
from termwise.functions.dates import MICROS_PER_HOUR, end_of_utc_day, utc_date_sql
from termwise.functions.status import LIVE_STATUSES
from termwise.operators.joins import join_dimension
from termwise.operators.periods import fill_missing_periods
from termwise.operators.rows import deduplicate_by_key, union_by_name
from termwise.operators.running import RunningAggregate, with_running_aggregates
from termwise.operators.spans import (
    BLOCK_DAYS,
    FIRST_DAY_MASK,
    to_day_bitmaps,
    with_covering_span,
)
from termwise.sources.scratch import materialize


class SlaTargets(NamedTuple):
    """Maximum hours from a ticket's opening to its first reply and to its resolution."""

    reply: float
    resolution: float


# SLA targets by priority. The None entry is also the default for unlisted priorities.
SLA_HOURS = {
    "urgent": SlaTargets(1, 8),
    "high": SlaTargets(4, 24),
    None: SlaTargets(24, 72),
}

_LATEST_VERSION_ORDER = (
    "updated_at",
    "resolved_at",
    "first_reply_at",
    "opened_at",
    "priority",
    "topic",
    "customer_id",
)


def stage_tickets(raw: DataFrame) -> DataFrame:
    """Lowercase the `priority` and `topic` columns of the raw ticket versions."""
    return raw.withColumns({name: F.lower(name) for name in ("priority", "topic")})


def compute_ticket_sla(
    versions: DataFrame,
    as_of: date,
    sla_hours: Mapping[str | None, SlaTargets] = SLA_HOURS,
) -> DataFrame:
    """Return each ticket's latest version at the end of `as_of`, with its SLA breach times and a reopened flag.

    Resolving a ticket also counts as a reply for the reply SLA.
    """
    cutoff = literal(end_of_utc_day(as_of))
    versions_as_of = versions.where(
        f"opened_at < {cutoff} AND updated_at < {cutoff}"
    ).selectExpr(
        "*",
        "IF(resolved_at IS NULL, updated_at, NULL) AS seen_open",
        "IF(resolved_at IS NULL, NULL, updated_at) AS seen_resolved",
    )
    latest = deduplicate_by_key(
        versions_as_of,
        ["ticket_id"],
        _LATEST_VERSION_ORDER,
        over_all_rows={"seen_open": "max", "seen_resolved": "min"},
    )

    def breached_at_sql(sla_type: str, end_columns: str) -> str:
        sla_micros = {
            priority: round(getattr(targets, sla_type) * MICROS_PER_HOUR)
            for priority, targets in sla_hours.items()
        }
        cases = " ".join(
            f"WHEN {literal(priority)} THEN {micros}"
            for priority, micros in sla_micros.items()
        )
        deadline = f"timestamp_micros(unix_micros(opened_at) + CASE priority {cases} ELSE {sla_micros[None]} END)"
        return f"IF(least({end_columns}, {cutoff}) > {deadline}, {deadline}, NULL) AS {sla_type}_breached_at"

    duration = f"greatest(unix_micros(resolved_at) - unix_micros(opened_at), 0) / {MICROS_PER_HOUR}"
    return latest.selectExpr(
        *versions.columns,
        breached_at_sql("reply", "first_reply_at, resolved_at"),
        breached_at_sql("resolution", "resolved_at"),
        f"IF(resolved_at IS NULL, NULL, {duration}) AS resolution_hours",
        "(seen_open > seen_resolved) IS TRUE AS reopened",
    )


def compute_daily_backlog(
    tickets: DataFrame, changes: DataFrame, as_of: date, exposure_days: int = 30
) -> DataFrame:
    """Compute daily open tickets, overdue tickets and SLA breaches, plus churn rates with and without a recent breach.

    `changes` holds subscription spans with the change flags for their first day. A breach counts as
    recent for `exposure_days`, starting the day after it occurs.
    """
    event_dates = tickets.selectExpr(
        "customer_id",
        f"{utc_date_sql('opened_at')} AS opened",
        f"IF(resolved_at IS NULL, NULL, {utc_date_sql('greatest(opened_at, resolved_at)')}) AS resolved",
        f"{utc_date_sql('reply_breached_at')} AS unanswered",
        f"{utc_date_sql('resolution_breached_at')} AS overdue",
    ).selectExpr("*", "IF(overdue IS NULL, NULL, resolved) AS caught_up")
    event_types = event_dates.columns[1:]
    daily_counts = (
        event_dates.unpivot([], event_types, "kind", "day")
        .where(f"day <= {literal(as_of)}")
        .groupBy("day")
        .agg(
            *exprs(
                *(
                    f"count_if(kind = '{event_type}') AS {event_type}"
                    for event_type in event_types
                )
            )
        )
    )
    # There is only one row per day from here on, so the unpartitioned windows stay small.
    backlog = fill_missing_periods(daily_counts, "day", as_of).selectExpr(
        "day AS date",
        "opened AS opened_tickets",
        "resolved AS resolved_tickets",
        "sum(opened - resolved) OVER (ORDER BY day) AS open_tickets",
        "sum(overdue - caught_up) OVER (ORDER BY day) AS overdue_tickets",
        "unanswered AS reply_breaches",
        "overdue AS resolution_breaches",
    )
    breaches = event_dates.selectExpr(
        "customer_id", "explode(array_compact(array(unanswered, overdue))) AS date"
    )
    churn = _compute_churn_by_exposure(changes, breaches, exposure_days)
    return (
        backlog.join(churn, "date", "left")
        .fillna(0)
        .selectExpr(
            "*",
            "try_divide(breached_churned, breached_customers) AS churn_rate_breached",
            "try_divide(churned_customers - breached_churned, live_customers - breached_customers) AS churn_rate_other",
        )
    )


def summarize_issue_drivers(
    tickets: DataFrame, states: DataFrame, repeat_hours: int = 720
) -> DataFrame:
    """Aggregate ticket counts and resolution metrics by month, the customer's plan on the opening date, and topic.

    A ticket is a repeat if the same customer opened another on the same topic up to `repeat_hours` earlier.
    `tickets` is read several times, so callers should materialize it.
    """
    dated_tickets = tickets.selectExpr("*", f"{utc_date_sql('opened_at')} AS date")
    plan_spans = states.select("customer_id", "first_date", "last_date", "plan_id")
    daily_plans = with_covering_span(
        dated_tickets.select("customer_id", "date").distinct(),
        plan_spans,
        "customer_id",
    )
    with_plans = join_dimension(
        dated_tickets, daily_plans, ["customer_id", "date"], "left"
    ).selectExpr("*", "trunc(date, 'month') AS month")
    enriched = join_dimension(
        with_plans,
        _find_repeat_tickets(tickets, repeat_hours),
        ["customer_id", "topic", "opened_at"],
        "left",
    )
    enriched = materialize(enriched, "tickets")
    group_keys = ("month", "plan_id", "topic")

    totals = (
        union_by_name(
            [enriched, _get_median_values(enriched, group_keys, "resolution_hours")]
        )
        .groupBy(*group_keys)
        .agg(
            *exprs(
                "count(opened_at) AS tickets",
                "count(DISTINCT customer_id) AS customers",
                "count_if(reopened) AS reopened_tickets",
                "count(coalesce(reply_breached_at, resolution_breached_at)) AS breached_tickets",
                "count(is_repeat) AS repeat_tickets",
                "avg(middle) AS median_resolution_hours",
            )
        )
    )
    plan_total_agg = {"on_plan": RunningAggregate("sum", "tickets", "all")}
    topic_totals = materialize(totals, "topics")
    with_plan_totals = with_running_aggregates(
        topic_totals, ["month", "plan_id"], ["topic"], plan_total_agg
    )
    return with_plan_totals.selectExpr(
        *totals.columns, "tickets / on_plan AS topic_share"
    )


def _compute_churn_by_exposure(
    changes: DataFrame, breaches: DataFrame, exposure_days: int
) -> DataFrame:
    """Count churn-eligible and churned customers per date, overall and among those with a recent SLA breach."""
    churn_eligible_mask = (
        f"IF({one_of('prev_status', LIVE_STATUSES)}, {FIRST_DAY_MASK}, 0)"
        f" | IF({one_of('status', LIVE_STATUSES)}, days & ~{FIRST_DAY_MASK}, 0)"
    )
    subscription_bitmaps = to_day_bitmaps(changes).selectExpr(
        "customer_id",
        "block",
        f"{churn_eligible_mask} AS live",
        f"IF(churn_flag = 1, {FIRST_DAY_MASK}, 0) AS churned",
    )
    exposures = breaches.selectExpr(
        "customer_id", "date + 1 AS first_date", f"date + {exposure_days} AS last_date"
    )
    metric_masks = {
        "live_customers": "live",
        "churned_customers": "churned",
        "breached_customers": "live & exposed",
        "breached_churned": "churned & exposed",
    }
    return (
        union_by_name(
            [
                subscription_bitmaps,
                to_day_bitmaps(exposures).selectExpr(
                    "customer_id", "block", "days AS exposed"
                ),
            ]
        )
        .where("customer_id IS NOT NULL")
        .groupBy("customer_id", "block")
        .agg(
            *exprs(
                *(
                    f"bit_or({name}) AS {name}"
                    for name in ("live", "churned", "exposed")
                )
            )
        )
        .where("live != 0")
        .selectExpr("*", f"explode(sequence(0, {BLOCK_DAYS - 1})) AS offset")
        .groupBy(F.expr("date_from_unix_date(block + offset) AS date"))
        .agg(
            *exprs(
                *(
                    f"sum(bit_get({mask}, offset)) AS {name}"
                    for name, mask in metric_masks.items()
                )
            )
        )
    )


def _find_repeat_tickets(tickets: DataFrame, repeat_hours: int) -> DataFrame:
    """Return the distinct customer, topic and opening time of repeat tickets, flagged with `is_repeat`."""
    open_events = (
        tickets.select("customer_id", "topic", "opened_at").dropna().distinct()
    )
    previous_open_agg = {"earlier": RunningAggregate("max", "opened_at", "before")}
    return (
        with_running_aggregates(
            open_events, ["customer_id", "topic"], ["opened_at"], previous_open_agg
        )
        .where(
            f"unix_micros(opened_at) - unix_micros(earlier) <= {repeat_hours * MICROS_PER_HOUR}"
        )
        .selectExpr(*open_events.columns, "true AS is_repeat")
    )


def _get_median_values(
    df: DataFrame, group_keys: tuple[str, ...], value_col: str
) -> DataFrame:
    """Return each group's one or two `middle` values. Unlike Spark's exact median, this never holds a group in memory."""
    value_counts = (
        df.where(f"{value_col} IS NOT NULL").groupBy(*group_keys, value_col).count()
    )
    count_aggs = {
        "so_far": RunningAggregate("sum", "count"),
        "total": RunningAggregate("sum", "count", "all"),
    }
    ranked = with_running_aggregates(value_counts, group_keys, [value_col], count_aggs)
    return ranked.where("total BETWEEN 2 * (so_far - count) AND 2 * so_far").selectExpr(
        *group_keys, f"{value_col} AS middle"
    )
