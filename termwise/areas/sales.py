"""Deal stage history, win/loss analysis and daily open pipeline. All dates are UTC."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwise.functions.columns import exprs, literal, one_of
from termwise.functions.dates import end_of_utc_day, utc_date_sql
from termwise.operators.joins import join_dimension
from termwise.operators.periods import fill_missing_periods
from termwise.operators.rows import deduplicate_by_key
from termwise.operators.running import RunningAggregate, with_running_aggregates
from termwise.operators.skew import build_hot_key_condition
from termwise.sources.scratch import materialize

OPEN_STAGES = ("prospect", "qualified", "proposal", "negotiation")
# In ascending precedence. When changes share a timestamp, the highest stage is kept.
STAGES = (*OPEN_STAGES, "lost", "won")


def stage_deal_changes(raw: DataFrame) -> DataFrame:
    """Lowercase the `stage` column of the raw change log."""
    return raw.withColumn("stage", F.lower("stage"))


def changes(change_log: DataFrame, as_of: date) -> DataFrame:
    """Deduplicate the staged change log by opportunity and timestamp through `as_of`, dropping unknown stages."""
    valid_changes = change_log.where(
        f"{one_of('stage', STAGES)} AND changed_at < {literal(end_of_utc_day(as_of))}"
    )
    ranked = valid_changes.selectExpr(
        "*", f"array_position(array{STAGES}, stage) AS rank"
    )
    order_by = ["rank", "amount", "owner", "customer_id"]
    return deduplicate_by_key(ranked, ["opportunity_id", "changed_at"], order_by).drop(
        "rank"
    )


def build_stage_history(change_log: DataFrame, as_of: date) -> DataFrame:
    """Return one row per interval a deal spent in a stage, with that interval's final customer, owner and amount."""
    is_hot_key = build_hot_key_condition(change_log, ["opportunity_id"])

    def with_deal_aggregates(
        df: DataFrame, **aggregates: RunningAggregate
    ) -> DataFrame:
        return with_running_aggregates(
            df, ["opportunity_id"], ["changed_at"], aggregates, hot=is_hot_key
        )

    lagged = with_deal_aggregates(
        changes(change_log, as_of),
        previous=RunningAggregate("max", "struct(changed_at, stage)", "before"),
    )
    numbered = with_deal_aggregates(
        lagged, number=RunningAggregate("sum", "int(NOT (stage <=> previous.stage))")
    )
    # Emit each change for both its own interval and the previous one, to derive the latter's `left_at`.
    return (
        numbered.selectExpr(
            "*",
            "stack(2, int(number), true, int(number - 1), false) AS (spell_no, is_own)",
        )
        .where("spell_no > 0")
        .groupBy("opportunity_id", "spell_no")
        .agg(
            *exprs(
                "min(changed_at) FILTER (WHERE is_own) AS entered_at",
                "min(changed_at) FILTER (WHERE NOT is_own) AS left_at",
                "max(struct(changed_at, stage, customer_id, owner, amount)) FILTER (WHERE is_own) AS last",
            )
        )
        .select(
            "opportunity_id",
            "spell_no",
            "last.stage",
            "entered_at",
            "left_at",
            "last.customer_id",
            "last.owner",
            "last.amount",
        )
    )


def summarize_win_loss(stage_history: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate deals whose latest stage is won or lost by month, segment and owner, with subtotals at each `level`."""
    closed_deals = (
        stage_history.groupBy("opportunity_id")
        .agg(
            *exprs(
                "max(struct(spell_no, stage, entered_at, customer_id, owner, amount)) AS last",
                f"{utc_date_sql('min(entered_at)')} AS opened_on",
            )
        )
        .selectExpr(
            "last.*", "opened_on", f"{utc_date_sql('last.entered_at')} AS closed_on"
        )
        .where("stage IN ('won', 'lost')")
        .selectExpr(
            "*", "trunc(closed_on, 'month') AS month", "stage = 'won' AS is_won"
        )
    )
    grouping_sets = {
        "detail": ("month", "country", "channel", "owner"),
        "segment": ("month", "country", "channel"),
        "owner": ("month", "owner"),
        "month": ("month",),
    }
    return (
        join_dimension(
            materialize(closed_deals, "deals"), customers, ["customer_id"], "left"
        )
        .fillna({"country": "unknown", "channel": "unknown", "owner": "unassigned"})
        .groupingSets(list(grouping_sets.values()), *grouping_sets["detail"])
        .agg(
            *exprs(
                f"array{tuple(grouping_sets)}[2 * grouping(country) + grouping(owner)] AS level",
                "count_if(is_won) AS won_deals",
                "count_if(NOT is_won) AS lost_deals",
                "coalesce(sum(amount) FILTER (WHERE is_won), 0) AS won_amount",
                "coalesce(sum(amount) FILTER (WHERE NOT is_won), 0) AS lost_amount",
                "avg(int(is_won)) AS win_rate",
                "avg(datediff(closed_on, opened_on)) FILTER (WHERE is_won) AS mean_days_to_win",
            )
        )
        .selectExpr("level", "* EXCEPT (level)")
    )


def summarize_open_deals(
    change_log: DataFrame, as_of: date, stale_after_days: int = 30
) -> DataFrame:
    """Compute end-of-day deal count, value and mean age for each open stage, along with daily entries and exits.

    Deals are never exploded into one row per day. Each state emits a positive delta on its first day and
    a negative delta when the next state begins, and running sums over the calendar give the daily totals.
    """
    dated_changes = (
        changes(change_log, as_of)
        .drop("customer_id", "owner")
        .selectExpr("*", f"{utc_date_sql('changed_at')} AS date")
    )
    # A deal has at most one row per day here, so window partitions are bounded by the number of days.
    deal_window = "OVER (PARTITION BY opportunity_id ORDER BY date)"
    states = deduplicate_by_key(
        dated_changes, ["opportunity_id", "date"], ["changed_at"]
    ).selectExpr(
        "*",
        f"unix_date(first(date) {deal_window}) AS born",
        f"lag(stage) {deal_window} AS stage_before",
        f"lead(stage) {deal_window} AS stage_after",
        f"lead(date) {deal_window} AS ends",
        f"date_add(date, {stale_after_days + 1}) AS stales",
    )
    # A deal's first state also emits a zero delta for every open stage, so all date series start together.
    events = states.selectExpr(
        "*",
        f"""stack({3 + len(OPEN_STAGES)},
                  date, stage, 1, 0,
                  ends, stage, -1, -int(stales < ends),
                  IF(ends <= stales, NULL, stales), stage, 0, 1,
                  {", ".join(f"IF(stage_before IS NULL, date, NULL), '{stage}', 0, 0" for stage in OPEN_STAGES)}
            ) AS (day, counted_in, sign, stale)""",
    )
    exit_condition_prefix = "sign = -1 AND stage_after"
    daily_deltas = (
        events.where(f"day <= {literal(as_of)} AND {one_of('counted_in', OPEN_STAGES)}")
        .groupBy("counted_in", "day")
        .agg(
            *exprs(
                "sum(sign) AS deals",
                "coalesce(sum(CASE sign WHEN 1 THEN amount WHEN -1 THEN -amount END), 0) AS value",
                "sum(stale) AS stale",
                "sum(sign * born) AS births",
                "count_if(sign = 1 AND NOT (stage_before <=> stage)) AS entered",
                f"count_if({exit_condition_prefix} != stage) AS exited",
                f"count_if({exit_condition_prefix} = 'won') AS exited_won",
                f"count_if({exit_condition_prefix} = 'lost') AS exited_lost",
            )
        )
    )
    running_window = "OVER (PARTITION BY counted_in ORDER BY day)"
    return fill_missing_periods(daily_deltas, "day", as_of, ["counted_in"]).selectExpr(
        "day AS date",
        "counted_in AS stage",
        f"sum(deals) {running_window} AS opportunities",
        f"sum(value) {running_window} AS open_amount",
        f"sum(stale) {running_window} AS stale_opportunities",
        f"unix_date(day) - try_divide(sum(births) {running_window}, sum(deals) {running_window}) AS mean_age_days",
        "entered",
        "exited",
        "exited_won",
        "exited_lost",
    )
