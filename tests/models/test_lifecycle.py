from termwise.models import lifecycle
from tests.builders import day, make_models, rows, version


def collect_daily_values(spark, versions, *columns):
    enriched_df = make_models(spark, raw_subscriptions=versions).enriched_days
    return [record[1:] for record in rows(enriched_df, "date", *columns)]


def test_expired_term_is_not_churn_and_prev_mrr_skips_date_gaps(spark):
    versions = [version(1, 1, mrr=10), version(20, 21, mrr=20)]
    assert collect_daily_values(
        spark, versions, "prev_mrr", "churn_flag", "upgrade_flag"
    ) == [(None, 0, 0), (10, 0, 1), (20, 0, 0)]


def test_churn_requires_previous_day_to_be_active_or_trialing(spark):
    versions = [
        version(1, 1, "cancelled"),
        version(2, 2, "trialing"),
        version(3, 4, "cancelled"),
    ]
    assert collect_daily_values(spark, versions, "churn_flag") == [
        (0,),
        (0,),
        (1,),
        (0,),
    ]


def test_reactivation_is_limited_to_60_days_but_returning_flag_has_no_limit(spark):
    versions = [
        version(1, 1, "cancelled"),
        version(61, 61),
        version(62, 62, "cancelled"),
        version(123, 123),
    ]
    assert collect_daily_values(
        spark, versions, "reactivation_flag", "new_vs_returning_customer_flag"
    ) == [
        (0, "new_customer"),
        (1, "returning_customer"),
        (0, "existing_customer"),
        (0, "returning_customer"),
    ]


def test_upgrade_requires_paying_status_and_downgrade_requires_positive_mrr(spark):
    daily_states = [
        ("trialing", 99),
        ("trialing", 49),
        ("trialing", 99),
        ("active", 0),
        ("non_renewing", 5),
    ]
    versions = [
        version(n, n, status, mrr) for n, (status, mrr) in enumerate(daily_states)
    ]
    assert collect_daily_values(spark, versions, "upgrade_flag", "downgrade_flag") == [
        (0, 0),
        (0, 1),
        (0, 0),
        (0, 0),
        (1, 0),
    ]


def test_billing_cycle_number_resets_on_status_change(spark):
    versions = [version(1, 1), version(2, 2), version(2, 3, "cancelled"), version(4, 4)]
    assert collect_daily_values(spark, versions, "billing_cycle_number") == [
        (1,),
        (2,),
        (1,),
        (1,),
    ]


def test_earlier_term_keeps_billing_cycle_number_after_overlap(spark):
    assert collect_daily_values(
        spark, [version(1, 3), version(2, 2, mrr=99)], "billing_cycle_number"
    ) == [(1,), (2,), (1,)]


def test_status_interval_spans_date_gaps_and_null_statuses(spark):
    versions = [
        version(1, 2),
        version(9, 9, None),
        version(10, 10, "cancelled"),
        version(11, 11),
    ]
    assert rows(
        lifecycle.build_status_intervals(
            make_models(spark, raw_subscriptions=versions).changes
        )
    ) == [
        ("c", 0, day(1), day(10), 4, "active", "cancelled", 3),
        ("c", 1, day(11), day(11), 1, "active", "active", 1),
    ]
