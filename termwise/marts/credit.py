"""Extended attribution reports: repeat purchases, lookback sensitivity and alternative attribution models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwise.functions.channels import channel_group
from termwise.functions.columns import exprs
from termwise.functions.dates import MICROS_PER_DAY
from termwise.models.attribution import (
    FIRST_TOUCH_IS_PAID,
    TIE_BREAKERS,
    join_first_purchase,
    within_lookback,
)
from termwise.operators.joins import join_dimension
from termwise.operators.markov import compute_state_probabilities
from termwise.operators.rows import union_by_name
from termwise.operators.running import RunningAggregate, with_running_aggregates
from termwise.sources.scratch import materialize

# Encodes the first two criteria of the purchase attribution rule as one score: 2 for same-day, plus 1 for paid.
_TOUCH_PRIORITY = "2 * is_same_day + int(is_paid)"

# Sort order for rows with the same timestamp, chosen so that the lookback window is inclusive at both ends.
_WINDOW_OPENS, _TOUCH, _PURCHASE = range(3)


def attribute_all_purchases(
    touches: DataFrame,
    purchases: DataFrame,
    lookback_days: int,
    hot_key_filter: str | None = None,
) -> DataFrame:
    """Apply the purchase attribution rule to every purchase. Touches are deduplicated.

    To avoid a range join, purchases and touches are unioned into one timeline per customer. Each purchase
    is attributed to either the latest touch or the latest paid touch, both tracked as running aggregates.
    The touch count is the difference in a running count between the start and end of the lookback window.

    Throughout this module, `hot_key_filter` is a predicate from `Feeds.hot_customers`; it avoids recounting rows.
    """
    valid_purchases = materialize(
        purchases.where(
            "customer_id IS NOT NULL AND transaction_timestamp IS NOT NULL"
        ),
        "purchases",
    )
    window_bounds = valid_purchases.selectExpr(
        "customer_id",
        "struct(transaction_id, transaction_timestamp AS purchase_ts, amount, transaction_date) AS purchase",
        f"""stack(2, {_WINDOW_OPENS}, unix_micros(transaction_timestamp) - {lookback_days * MICROS_PER_DAY},
                     {_PURCHASE}, unix_micros(transaction_timestamp)) AS (kind, micros)""",
    )
    buyer_touches = (
        join_dimension(
            touches,
            valid_purchases.select("customer_id").distinct(),
            ["customer_id"],
            "left_semi",
            hot_key_filter,
        )
        .distinct()
        .selectExpr(
            "customer_id",
            f"struct(event_timestamp, {TIE_BREAKERS}, is_paid, event_date) AS touch",
            f"{_TOUCH} AS kind",
            "unix_micros(event_timestamp) AS micros",
        )
    )
    timeline = with_running_aggregates(
        union_by_name([window_bounds, buyer_touches]),
        keys=["customer_id"],
        order=["micros", "kind", "purchase.transaction_id"],
        hot=hot_key_filter,
        totals={
            "touches_so_far": RunningAggregate("sum", f"int(kind = {_TOUCH})"),
            "purchase_number": RunningAggregate("sum", f"int(kind = {_PURCHASE})"),
            "latest": RunningAggregate("max", "touch"),
            "latest_paid": RunningAggregate("max", "IF(touch.is_paid, touch, NULL)"),
        },
    )

    def touch_in_window_sql(touch_col: str) -> str:
        return f"IF(unix_micros(max({touch_col}).event_timestamp) >= min(micros), max({touch_col}), NULL) AS {touch_col}"

    return (
        timeline.where(f"kind != {_TOUCH}")
        .groupBy("customer_id", "purchase")
        .agg(
            *exprs(
                "max(purchase_number) AS purchase_number",
                "max(touches_so_far) - min(touches_so_far) AS touches",
                touch_in_window_sql("latest"),
                touch_in_window_sql("latest_paid"),
            )
        )
        .selectExpr(
            "*",
            """CASE purchase.transaction_date WHEN latest_paid.event_date THEN latest_paid
                                              WHEN latest.event_date THEN latest
                                              ELSE coalesce(latest_paid, latest) END AS touch""",
        )
        .selectExpr(
            "purchase.transaction_id",
            "customer_id",
            "purchase.purchase_ts",
            "purchase.amount",
            "purchase_number",
            "touches",
            "touch.event_timestamp AS touch_ts",
            *(
                f"touch.{name}"
                for name in ("utm_source", "utm_medium", "utm_campaign", "is_paid")
            ),
        )
        .withColumn("channel_group", channel_group("is_paid"))
    )


def compute_multi_touch_credit(
    candidates: DataFrame, half_life_days: int = 7
) -> DataFrame:
    """Split credit for each first purchase across its candidate touches, and sum it by source and medium.

    `linear_credit` weights touches equally. `time_decay_credit` halves a touch's weight for every
    `half_life_days` between the touch and the purchase. Each column sums to the number of buyers.
    """
    half_lives_sql = f"(unix_micros(purchase_ts) - unix_micros(event_timestamp)) / {half_life_days * MICROS_PER_DAY}"
    channel_weights = candidates.groupBy("customer_id", "utm_source", "utm_medium").agg(
        *exprs("count(*) AS touches", f"sum(pow(0.5, {half_lives_sql})) AS weight")
    )
    channel_weights = materialize(channel_weights, "channels")
    buyer_totals = channel_weights.groupBy("customer_id").agg(
        *exprs("sum(touches) AS all_touches", "sum(weight) AS all_weight")
    )
    return (
        join_dimension(channel_weights, buyer_totals, ["customer_id"])
        .groupBy("utm_source", "utm_medium")
        .agg(
            *exprs(
                "sum(touches) AS touches",
                "count(*) AS buyers_touched",
                "sum(touches / all_touches) AS linear_credit",
                "sum(weight / all_weight) AS time_decay_credit",
            )
        )
    )


def compare_attribution_rules(
    touches: DataFrame, first_purchases: DataFrame, lookback_days: int
) -> DataFrame:
    """Count buyers by the channel credited under each of the first-touch, purchase and last-touch rules."""
    lookback_filter = f"FILTER (WHERE {within_lookback(lookback_days)})"
    buyers = (
        join_first_purchase(touches, first_purchases)
        .selectExpr("*", "IF(is_paid, event_timestamp, NULL) AS paid_timestamp")
        .groupBy("customer_id")
        .agg(
            *exprs(
                f"{FIRST_TOUCH_IS_PAID} AS first_is_paid",
                f"max({_TOUCH_PRIORITY}) {lookback_filter} AS merit",
                f"max(paid_timestamp) {lookback_filter} AS last_paid",
                f"max(event_timestamp) {lookback_filter} AS last_touch",
                f"bool_and(event_name <=> 'purchase') {lookback_filter} AS credits_itself",
            )
        )
        .where("merit IS NOT NULL")
    )
    return buyers.groupBy(
        channel_group("first_is_paid").alias("first_touch_channel_group"),
        channel_group(F.expr("merit % 2 = 1")).alias("purchase_channel_group"),
        channel_group(F.expr("last_paid = last_touch")).alias("last_touch_group"),
        F.expr("last_paid IS NOT NULL AS had_paid_touch"),
    ).agg(
        *exprs(
            "count(*) AS customers",
            "count_if(merit >= 2) AS same_day_touches",
            "count_if(credits_itself) AS only_purchase_events",
        )
    )


def compute_lookback_sensitivity(
    touches: DataFrame,
    first_purchases: DataFrame,
    lookback_days: int,
    windows: Sequence[int] = (1, 7, 30, 60, 90),
) -> DataFrame:
    """Count buyers by channel for each lookback in `windows`, and how many differ from the `lookback_days` baseline."""
    # One flag per window: 1 if attributed to a paid touch, 0 if organic, null if unattributed.
    paid_flag_exprs = [
        f"max({_TOUCH_PRIORITY}) FILTER (WHERE {within_lookback(days)}) % 2 AS paid_{days}"
        for days in sorted({*windows, lookback_days})
    ]
    paid_flags = (
        join_first_purchase(touches, first_purchases)
        .groupBy("customer_id")
        .agg(*exprs(*paid_flag_exprs))
    )
    structs_sql = ", ".join(
        f"""struct({days} AS lookback_days,
                   count(*) AS buyers,
                   count_if(paid_{days} = 1) AS paid_buyers,
                   count_if(paid_{days} = 0) AS organic_buyers,
                   count_if(paid_{days} IS NULL) AS unattributed_buyers,
                   count_if(paid_{days} IS DISTINCT FROM paid_{lookback_days}) AS changed_buyers)"""
        for days in windows
    )
    buyers = first_purchases.join(paid_flags, "customer_id", "left")
    return buyers.selectExpr(f"array({structs_sql}) AS rows").selectExpr("inline(rows)")


def count_path_transitions(
    touches: DataFrame, first_purchases: DataFrame, hot_key_filter: str | None = None
) -> DataFrame:
    """Count transitions from state `a` to `b` in each customer's path up to any first purchase, as `count`.

    States are 'start', 'buy', 'lost', 'untagged' for a null source, and '=' followed by a source.
    Touches are deduplicated.
    """
    path_touches = (
        join_dimension(
            touches.where("customer_id IS NOT NULL").drop("is_paid"),
            first_purchases,
            ["customer_id"],
            "left",
            hot_key_filter,
        )
        .where("purchase_ts IS NULL OR event_timestamp <= purchase_ts")
        .distinct()
        .selectExpr(
            "customer_id",
            "event_timestamp",
            "utm_source",
            "coalesce(concat('=', utm_source), 'untagged') AS state",
            "IF(purchase_ts IS NULL, 'lost', 'buy') AS ending",
        )
    )
    ordered_touches = with_running_aggregates(
        path_touches,
        keys=["customer_id"],
        order=["event_timestamp", "utm_source"],
        hot=hot_key_filter,
        totals={
            "previous": RunningAggregate(
                "max", "struct(event_timestamp, utm_source, state)", rows="before"
            ),
            "position": RunningAggregate("sum", "1"),
            "length": RunningAggregate("sum", "1", rows="all"),
        },
    )
    transitions = ordered_touches.selectExpr(
        "stack(2, coalesce(previous.state, 'start'), state, state, IF(position = length, ending, NULL)) AS (a, b)"
    )
    return transitions.where("b IS NOT NULL").groupBy("a", "b").count()


def compute_removal_effects(
    touches: DataFrame, first_purchases: DataFrame, hot_key_filter: str | None = None
) -> DataFrame:
    """Attribute buyers to sources by Markov removal effect: the share of conversions lost without each source.

    Removing a source loses exactly the paths that reach it and then convert. Both probabilities derive
    from the chain's expected visit counts, so the chain is solved only once for all sources.
    """
    transitions = materialize(
        count_path_transitions(touches, first_purchases, hot_key_filter), "steps"
    )
    outgoing_totals = transitions.groupBy("a").agg(
        *exprs("sum(count) AS touches", "sum(IF(b = 'buy', count, 0)) AS buyers")
    )
    transition_probs = join_dimension(transitions, outgoing_totals, ["a"]).selectExpr(
        "a", "b", "count / touches AS probability"
    )
    states = outgoing_totals.join(
        compute_state_probabilities(transition_probs, "start", "buy"),
        F.expr("a = state"),
    )
    removal_losses = materialize(
        states.selectExpr("state", "touches", "buyers", "reached * succeeds AS lost"),
        "losses",
    )
    sum_exprs = (
        "IF(state = 'start', lost, 0)",
        "IF(state = 'start', 0, lost)",
        "buyers",
    )
    conversion_prob, total_loss, total_buyers = removal_losses.selectExpr(
        *(f"coalesce(sum({expr}), 0)" for expr in sum_exprs)
    ).first()
    return removal_losses.where("state != 'start'").selectExpr(
        "IF(state = 'untagged', NULL, substring(state, 2)) AS utm_source",
        "touches",
        f"try_divide(lost, {conversion_prob}D) AS removal_effect",
        f"{total_buyers} * try_divide(lost, {total_loss}D) AS credited_buyers",
    )
