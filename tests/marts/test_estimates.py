"""Tests for reports with no exact SQL equivalent, checked against brute-force references."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from termwise.definitions import render_definition, expand_definitions
from termwise.marts import credit, jobs
from tests.builders import at, event, make_models, payment, rows
from tests.compare import assert_same_rows, run_sql


@pytest.fixture(params=["large_sample_dir", "tangled_dir", "empty_dir"])
def data_dir(request):
    if request.param == "tangled_dir":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


def query_exact_rows(query, data_dir):
    return [
        tuple(row.values())
        for row in run_sql(expand_definitions(query), data_dir).to_pylist()
    ]


def test_rolling_active_subscriptions_are_exact(spark, data_dir):
    expected = run_sql(render_definition("rolling_active_subscriptions"), data_dir)
    assert_same_rows(
        jobs.approx_rolling_active_subscriptions(spark, data_dir), expected
    )


def test_campaign_reach_is_within_three_percent_for_all_grouping_sets(spark, data_dir):
    exact_rows = query_exact_rows(
        """SELECT utm_campaign, date_trunc('month', event_date)::DATE AS month, count(*), count(DISTINCT user_id)
           FROM $stage_events WHERE user_id IS NOT NULL AND utm_campaign IS NOT NULL
           GROUP BY CUBE (utm_campaign, month) HAVING count(*) > 0""",
        data_dir,
    )
    estimates = {
        record[1:3]: record[3:]
        for record in rows(jobs.approx_campaign_reach(spark, data_dir))
    }
    assert estimates == {
        (campaign, month): (event_count, pytest.approx(user_count, rel=0.03, abs=2))
        for campaign, month, event_count, user_count in exact_rows
    }


def test_time_to_purchase_percentiles_are_observed_values_within_rank_tolerance(
    spark, data_dir
):
    delays = dict(
        query_exact_rows(
            """SELECT first_touch_source, list_sort(list((epoch_us(bought_at) - epoch_us(first_touch_ts)) // 1000000))
               FROM $fact_user_attribution
               JOIN (SELECT customer_id, purchase_ts AS bought_at FROM $first_purchases) USING (customer_id)
               WHERE bought_at >= first_touch_ts GROUP BY ALL""",
            data_dir,
        )
    )
    result = rows(jobs.approx_time_to_purchase(spark, data_dir))
    assert {source: buyer_count for source, buyer_count, *_ in result} == {
        source: len(values) for source, values in delays.items()
    }
    for source, buyer_count, *estimates in result:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            ranks = range(
                bisect_left(delays[source], estimate) + 1,
                bisect_right(delays[source], estimate) + 1,
            )
            assert (
                min(abs(rank - quantile * buyer_count) for rank in ranks)
                <= 0.01 * buyer_count + 1
            )


def solve_conversion_probability(transition_counts, removed_state=None):
    """Compute the Markov chain's conversion probability by matrix inversion. Paths end on entering `removed_state`."""
    state_index = {
        state: index
        for index, state in enumerate({"start", "buy"}.union(*transition_counts))
    }
    transition_matrix = np.zeros((len(state_index), len(state_index)))
    for (src, dst), count in transition_counts.items():
        transition_matrix[state_index[src], state_index[dst]] = (
            0 if src == removed_state else count
        )
    transition_matrix /= np.maximum(transition_matrix.sum(axis=1, keepdims=True), 1)
    return np.linalg.inv(np.eye(len(state_index)) - transition_matrix)[
        state_index["start"], state_index["buy"]
    ]


def test_removal_effects_match_solving_markov_chain_per_source(spark, data_dir):
    paths = defaultdict(list)
    for customer_id, outcome, source in query_exact_rows(
        """SELECT customer_id, if(purchase_ts IS NULL, 'lost', 'buy') AS ending,
                  unnest(list(utm_source ORDER BY event_timestamp, utm_source NULLS FIRST))
           FROM $touch_log LEFT JOIN $first_purchases USING (customer_id)
           WHERE customer_id IS NOT NULL AND (event_timestamp > purchase_ts) IS NOT TRUE
           GROUP BY customer_id, ending""",
        data_dir,
    ):
        paths[customer_id, outcome].append((source,))
    transition_counts = Counter(
        transition
        for (_, outcome), path in paths.items()
        for transition in pairwise(["start", *path, outcome])
    )
    touch_counts = Counter(state for path in paths.values() for state in path)
    effects = {
        state: 1
        - solve_conversion_probability(transition_counts, state)
        / solve_conversion_probability(transition_counts)
        for state in touch_counts
    }
    buyer_count = sum(outcome == "buy" for _, outcome in paths)

    assert {
        record[:1]: record[1:]
        for record in rows(jobs.markov_source_attribution(spark, data_dir))
    } == {
        state: pytest.approx(
            (touch_counts[state], effect, buyer_count * effect / sum(effects.values()))
        )
        for state, effect in effects.items()
    }


def test_non_converting_source_gets_exactly_zero_credit(spark):
    visits = [
        event(at(1), source="forum"),
        *(event(at(n), source="dead_end", user="other") for n in (1, 2)),
    ]
    models = make_models(spark, raw_events=visits, raw_transactions=[payment(at(1))])
    effects_df = credit.compute_removal_effects(models.touches, models.first_purchases)
    assert rows(effects_df) == [("dead_end", 2, 0, 0), ("forum", 1, 1, 1)]


def test_removal_effect_and_credit_are_null_without_purchases(spark):
    models = make_models(spark, raw_events=[event(at(1))])
    assert rows(
        credit.compute_removal_effects(models.touches, models.first_purchases)
    ) == [(None, 1, None, None)]
