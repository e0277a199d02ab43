"""Tests for trial abuse detection. All fingerprints and IP addresses are synthetic."""

from termwise.abuse import network, score, signals
from tests.builders import at, day, feeds, make_df, make_models, rows, signup, version


def make_signups(spark, *records):
    return feeds(spark, raw_trial_signups=records)["raw_trial_signups"]


def test_reuse_requires_strictly_earlier_signup_by_another_customer(spark):
    signups_df = make_signups(
        spark,
        signup(1, "a", at(1), device="d"),
        signup(2, "a", at(100), device="d"),
        signup(3, "b", at(200), device="d", card="k"),
        signup(4, "a", at(300), device="d"),
        signup(5, "c", at(200), device="k", card="k"),
    )
    scored_df = score.compute_risk_scores(signups_df)
    assert rows(
        scored_df.where("risk_score > 0"), "signup_id", "device_reused", "action"
    ) == [
        (3, True, "limit"),
        (4, True, "limit"),
    ]


def test_repeat_trial_window_is_sixty_days_inclusive(spark):
    signups_df = make_signups(
        spark,
        signup(1, "a", at(1)),
        signup(2, "a", at(61)),
        signup(3, "a", at(121, 0, 1)),
    )
    assert rows(score.compute_risk_scores(signups_df), "signup_id", "repeat_trial") == [
        (1, False),
        (2, True),
        (3, False),
    ]


def test_shared_identifiers_exclude_placeholders(spark):
    signups_df = make_signups(
        spark, *(signup(n, str(n), at(n), "", "unknown", None) for n in range(3))
    )
    assert signals.find_shared_identifiers(signups_df).isEmpty()


def test_only_valid_ipv4_addresses_have_subnet(spark):
    ip_addresses = [
        "192.0.2.255",
        "0.0.0.0",
        "192.0.2.256",
        "192.0.2.01",
        "192.0.2",
        "192.0.2.1\n",
        "192.0.2.１",
        "::1",
    ]
    signups_df = make_signups(
        spark, *(signup(n, "a", at(1), address=ip) for n, ip in enumerate(ip_addresses))
    )
    assert rows(signals.with_subnet(signups_df), "subnet") == [
        ("0.0.0.0/24",),
        ("192.0.2.0/24",),
    ]


def test_devices_and_cards_link_customers_but_ip_addresses_do_not(spark):
    signups_df = make_signups(
        spark,
        signup(1, "c", at(1), device="d"),
        signup(2, "b", at(1), device="d"),
        signup(3, "b", at(2), card="k"),
        signup(4, "a", at(1), card="k", address="192.0.2.1"),
        signup(5, "z", at(1), device="k", address="192.0.2.1"),
    )
    reviews_df = make_df(
        spark, "signup_id bigint, is_abuse boolean", [(1, True), (4, False), (99, True)]
    )
    assert rows(network.find_abuse_rings(signups_df)) == [
        ("a", "a", 3, 4),
        ("b", "a", 3, 4),
        ("c", "a", 3, 4),
    ]
    assert rows(network.compute_distance_to_abusers(signups_df, reviews_df)) == [
        ("a", 2, "c"),
        ("b", 1, "c"),
        ("c", 0, "c"),
    ]


def test_paid_period_between_trials_breaks_trial_loop(spark):
    statuses = ["trialing", "cancelled", "trialing", "active", "cancelled", "trialing"]
    changes_df = make_models(
        spark,
        raw_subscriptions=[version(n, n, status) for n, status in enumerate(statuses)],
    ).changes
    assert rows(signals.find_trial_loops(changes_df)) == [
        ("c", 3, 1, day(2), day(2), True)
    ]
