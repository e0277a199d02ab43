import pytest

from tests.builders import at, event, make_models, payment, rows

PURCHASED_AT = at(40, 12)


def organic_event(timestamp, campaign):
    return event(timestamp, campaign=campaign)


def paid_event(timestamp, campaign):
    return event(timestamp, medium="cpc", campaign=campaign)


@pytest.mark.parametrize(
    "touches",
    [
        pytest.param(
            [organic_event(at(40, 1), "chosen"), paid_event(at(39, 23), "other")],
            id="same day before paid",
        ),
        pytest.param(
            [paid_event(at(40, 1), "chosen"), organic_event(at(40, 2), "other")],
            id="paid before latest",
        ),
        pytest.param(
            [paid_event(at(30), "chosen"), paid_event(at(29), "other")],
            id="then the latest",
        ),
        pytest.param(
            [organic_event(PURCHASED_AT, "chosen"), paid_event(at(40, 12, 1), "other")],
            id="up to the purchase",
        ),
        pytest.param(
            [organic_event(at(10, 12), "chosen"), paid_event(at(10, 12, -1), "other")],
            id="from 720 hours before",
        ),
    ],
)
def test_purchase_is_attributed_to_highest_priority_touch_in_lookback_window(
    spark, touches
):
    second_purchase = payment(at(50), transaction="second")
    attribution_df = make_models(
        spark,
        raw_events=touches,
        raw_transactions=[payment(PURCHASED_AT), second_purchase],
    ).user_attribution
    assert rows(attribution_df, "purchase_ts", "purchase_campaign") == [
        (PURCHASED_AT, "chosen")
    ]


def test_first_and_trial_touches_use_earliest_event_and_prefer_paid_on_ties(spark):
    trials = [event(at(3), "start_trial", "forum"), event(at(4), "start_trial", "bing")]
    attribution_df = make_models(
        spark, raw_events=[organic_event(at(1), "z"), paid_event(at(1), "a"), *trials]
    ).user_attribution
    actual = rows(
        attribution_df, "first_touch_campaign", "trial_source", "trial_channel_group"
    )
    assert actual == [("a", "forum", "organic")]


def test_unattributed_purchase_has_null_timestamp_and_buyers_without_events_are_excluded(
    spark,
):
    purchases = [
        payment(PURCHASED_AT),
        payment(PURCHASED_AT, customer="untracked", transaction="u"),
    ]
    attribution_df = make_models(
        spark, raw_events=[paid_event(at(1), "old")], raw_transactions=purchases
    ).user_attribution
    assert rows(
        attribution_df, "customer_id", "purchase_ts", "purchase_channel_group"
    ) == [("c", None, "organic")]


def test_anonymous_visitors_are_grouped_as_one_customer_with_first_touch_only(spark):
    visits = [event(at(1), "start_trial", user=None), event(at(2), user=None)]
    attribution_df = make_models(
        spark, raw_events=visits, raw_transactions=[payment(at(3), customer=None)]
    ).user_attribution
    actual = rows(
        attribution_df, "customer_id", "first_touch_ts", "trial_start_ts", "purchase_ts"
    )
    assert actual == [(None, at(1), None, None)]
