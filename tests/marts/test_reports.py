"""Report tests with hand-calculated expected results, each covering window boundaries."""

import pytest

from termwise import Settings
from termwise.marts import jobs
from tests.builders import at, day, event, payment, rows, version, write_feeds

JANUARY = day(1)
FEBRUARY = day(32)
MARCH = day(61)


def test_winback_windows_include_day_30_and_day_90(spark, tmp_path):
    versions = [
        version(1, 1, "trialing", customer="trial"),
        version(2, 2, "cancelled", customer="trial"),
    ]
    for gap_days in (30, 31, 90, 91, 999):
        customer_id = f"c{gap_days}"
        versions += [
            version(1, 1, customer=customer_id),
            version(2, 2, "cancelled", 0, customer=customer_id),
        ]
        versions.append(version(2 + gap_days, None, mrr=7, customer=customer_id))
    winbacks_df = jobs.churn_winback(
        spark, write_feeds(tmp_path, raw_subscriptions=versions)
    )
    assert rows(winbacks_df) == [(JANUARY, 5, 1, 3, 4, 50, 28, 0.8)]


def test_stickiness_counts_active_users_over_7_and_30_day_windows(spark, tmp_path):
    visits = [
        event(at(1)),
        event(at(1, 5)),
        event(at(7), user="d"),
        event(at(7), user=None),
        event(at(32)),
    ]
    stickiness = rows(
        jobs.user_stickiness(
            spark, write_feeds(tmp_path, raw_events=visits), Settings(day(31))
        )
    )
    assert len(stickiness) == 31
    assert [stickiness[day_number - 1] for day_number in (1, 7, 8, 30, 31)] == [
        (day(1), 1, 1, 1, 1),
        (day(7), 1, 2, 2, 0.5),
        (day(8), 0, 1, 2, 0),
        (day(30), 0, 0, 2, 0),
        (day(31), 0, 0, 1, 0),
    ]


def test_cohort_ltv_is_cumulative_and_includes_purchases_before_first_touch(
    spark, tmp_path
):
    data_dir = write_feeds(
        tmp_path,
        raw_events=[
            event(at(32)),
            event(at(61, 0, -1), user="idle"),
            event(at(61), medium="cpc", user="new"),
        ],
        raw_transactions=[
            payment(at(n), amount, transaction=f"t{n}")
            for n, amount in ((5, 10), (70, 30), (71, 99))
        ],
    )
    assert rows(jobs.cohort_lifetime_value(spark, data_dir, Settings(day(70)))) == [
        (FEBRUARY, "organic", 0, 2, 1, 10, 5),
        (FEBRUARY, "organic", 1, 2, 1, 40, 20),
        (MARCH, "paid", 0, 1, 0, 0, 0),
    ]


def test_purchase_credit_is_split_across_touches_in_lookback_window(spark, tmp_path):
    data_dir = write_feeds(
        tmp_path,
        raw_events=[
            event(at(40), source="today"),
            event(at(33), source="last week"),
            event(at(40, 0, 1), source="too late"),
            event(at(10), source="on the edge", user="d"),
            event(at(10, 0, -1), source="too early", user="d"),
        ],
        raw_transactions=[
            payment(at(40)),
            payment(at(40), customer="d", transaction="u"),
        ],
    )
    assert rows(
        jobs.multi_touch_attribution(spark, data_dir),
        "utm_source",
        "linear_credit",
        "time_decay_credit",
    ) == [
        ("last week", 0.5, pytest.approx(1 / 3)),
        ("on the edge", 1, 1),
        ("today", 0.5, pytest.approx(2 / 3)),
    ]


def test_failed_payments_with_null_ids_are_not_deduplicated_across_customers(
    spark, tmp_path
):
    failures = [
        payment(at(1), kind="failed", customer=customer_id, transaction=None)
        for customer_id in ("a", "a", "b", "c")
    ]
    purchases = [
        payment(at(15), customer="a"),
        payment(at(16), customer="b", transaction="u"),
    ]
    recovery_df = jobs.failed_payment_recovery(
        spark, write_feeds(tmp_path, raw_transactions=failures + purchases)
    )
    assert rows(recovery_df) == [(JANUARY, 3, 1, 0, 2, 30, 20, 14)]
