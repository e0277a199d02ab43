from tests.builders import at, day, event, make_models, payment, rows, spend, version


def test_deduplicates_subscription_versions_keeping_latest_timestamp(spark):
    versions = [
        version(1, 5, "Active", updated=1),
        version(1, 5, "ACTIVE", updated=3),
        version(1, 5, "active", updated=None),
        version(1, 5, "active ", updated=None),
        version(1, 5, subscription=None),
    ]
    staged_df = make_models(spark, raw_subscriptions=versions).subscriptions
    assert rows(staged_df, "status", "updated_date") == [
        ("active", day(3)),
        ("active ", None),
    ]


def test_refund_with_same_transaction_id_does_not_remove_latest_purchase(spark):
    transactions = [
        payment(at(1, 10)),
        payment(at(1, 12), kind="Purchase"),
        payment(at(1, 13), kind="refund"),
        payment(None, 99),
    ]
    assert rows(make_models(spark, raw_transactions=transactions).purchases) == [
        ("t", "c", at(1, 12), day(1), 10, "purchase")
    ]


def test_deduplicates_purchases_with_null_transaction_id(spark):
    transactions = [payment(at(1), amount, transaction=None) for amount in (5, 7, None)]
    assert rows(
        make_models(spark, raw_transactions=transactions).purchases, "amount"
    ) == [(7,)]


def test_spend_deduplication_keeps_one_whole_row_and_is_case_sensitive(spark):
    spend_rows = [
        spend(1, 10, clicks=9),
        spend(1, 15, clicks=2),
        spend(1, None, clicks=99),
        spend(1, 1, "Brand"),
    ]
    staged_df = make_models(spark, raw_marketing_spend=spend_rows).spend
    assert rows(staged_df, "campaign", "cost", "clicks") == [
        ("Brand", 1, 1),
        ("brand", 15, 2),
    ]


def test_deduplicates_events_differing_only_in_case_or_empty_utm_tags(spark):
    events = [
        event(at(1), "Signup", "ÉTÉ", ""),
        event(at(1), "signup", "été", None),
        event(at(1), "", " ", user=None),
    ]
    staged_df = make_models(spark, raw_events=events).events
    assert rows(staged_df, "user_id", "event_name", "utm_source", "utm_medium") == [
        (None, "", " ", None),
        ("c", "signup", "été", None),
    ]
