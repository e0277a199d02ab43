from decimal import Decimal

from termwise import Models, Settings
from tests.builders import at, day, event, feeds, make_models, rows, spend, version


def test_cancellation_with_unchanged_price_has_zero_net_mrr_change(spark):
    kpis_df = make_models(
        spark, raw_subscriptions=[version(1, 1, mrr=49), version(2, 2, "cancelled", 49)]
    ).daily_kpis
    assert rows(
        kpis_df,
        "date",
        "new_subscriptions",
        "churned_subscriptions",
        "net_mrr_change",
        "ltv_estimate",
    ) == [
        (day(1), 1, 0, 49, None),
        (day(2), 0, 1, 0, 49.0),
    ]


def test_conversion_rate_divides_by_same_day_trial_starts(spark):
    trials = [
        version(start_day, 3, "trialing", customer=customer_id)
        for customer_id, start_day in (("a", 1), ("b", 2), ("c", 2))
    ]
    kpis_df = make_models(
        spark, raw_subscriptions=[*trials, version(2, 3, customer="a")]
    ).daily_kpis
    assert rows(kpis_df, "date", "trial_to_paid_conversion_rate") == [
        (day(1), 0.0),
        (day(2), 0.5),
        (day(3), None),
    ]


def test_subscription_shared_by_two_customers_is_counted_once(spark):
    kpis_df = make_models(
        spark,
        raw_subscriptions=[version(1, 1, customer="a"), version(1, 1, customer=None)],
    ).daily_kpis
    assert rows(kpis_df, "daily_active_subscriptions", "net_mrr_change") == [(1, 20)]


def test_spend_is_reported_only_on_subscription_dates_and_is_null_when_missing(spark):
    kpis_df = make_models(
        spark,
        raw_subscriptions=[version(1, 2)],
        raw_marketing_spend=[spend(1, 15), spend(1, 5, "newsletter"), spend(3, 99)],
        raw_events=[event(at(1), user=user_id) for user_id in ("a", "b", "c", None)],
    ).daily_kpis
    assert rows(
        kpis_df,
        "date",
        "total_spend",
        "paid_spend",
        "new_customers",
        "cac_blended",
        "cac_paid_only",
    ) == [
        (day(1), 20, 15, 3, Decimal("6.666666667"), None),
        (day(2), None, None, None, None, None),
    ]


def test_rolling_window_uses_rows_instead_of_calendar_days(spark):
    versions = [version(1, 1, mrr=10), version(50, 50, mrr=30), version(99, 99, mrr=70)]
    kpis_df = Models(
        feeds(spark, raw_subscriptions=versions), Settings(day(99), ltv_window_days=2)
    ).daily_kpis
    assert rows(kpis_df, "date", "arpu_30d") == [
        (day(1), 10.0),
        (day(50), 30.0),
        (day(99), 60.0),
    ]
