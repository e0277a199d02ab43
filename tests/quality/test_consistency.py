"""Tests for the reconciliation audits, using hand-computed expected results."""

from decimal import Decimal

from termwise import Settings
from termwise.quality import jobs
from tests.builders import at, day, rows, version, write_feeds


def test_snapshot_blind_spots_compares_exports_to_current_version(spark, tmp_path):
    exports_by_subscription = {
        "advances": {1: (1, 10), 2: (2, 20), 3: (2, 20)},
        "dips": {1: (5, 10), 2: (3, 20), 3: (4, 30), 4: (6, 40)},
        "returns": {1: (1, 10), 3: (1, 10)},
        "silent": {1: (1, 10), 2: (1, 20), 3: (None, 30), 4: (2, 40)},
        "unstamped": {1: (None, 10), 2: (2, 20), 3: (3, 30)},
    }
    exports = [
        {
            "exported_at": at(10 * export_number),
            **version(1, 9, mrr=mrr, subscription=subscription_id, updated=updated_day),
        }
        for subscription_id, history in exports_by_subscription.items()
        for export_number, (updated_day, mrr) in history.items()
    ]
    findings_df = jobs.snapshot_blind_spots(
        spark, write_feeds(tmp_path, subscription_exports=exports)
    )
    assert rows(findings_df, "subscription_id", "exported_at", "finding") == [
        ("dips", at(20), "stamp_went_back"),
        ("dips", at(30), "stamp_ignored"),
        ("returns", at(30), "came_back"),
        ("silent", at(20), "changed_silently"),
        ("silent", at(30), "changed_silently"),
        ("unstamped", at(20), "stamp_ignored"),
        ("unstamped", at(30), "stamp_ignored"),
    ]


def test_ledger_billing_reconciliation_flags_differences_of_at_least_one_dollar(
    spark, tmp_path
):
    billing_mrr = {
        "rounded": "10.99",
        "off": "11",
        "unbooked": "7",
        "booked_late": "10",
    }
    ledger_entries = [("rounded", at(1), 10), ("off", at(1), 10), ("gone", at(1), 5)]
    ledger_entries += [("booked_late", at(6, 0, -1), 10), ("booked_late", at(6), 99)]
    data_dir = write_feeds(
        tmp_path,
        raw_subscriptions=[
            version(1, None, mrr=mrr, customer=customer)
            for customer, mrr in billing_mrr.items()
        ],
        raw_subscription_events=[
            (f"{customer}{mrr}", customer, ts, None, None, 0, mrr)
            for customer, ts, mrr in ledger_entries
        ],
    )
    differences_df = jobs.ledger_billing_reconciliation(
        spark, data_dir, Settings(day(5))
    )
    assert rows(differences_df, "customer_id", "difference", "finding") == [
        ("gone", 5, "ledger_only"),
        ("off", -1, "amounts_differ"),
        ("unbooked", -7, "billing_only"),
    ]


def test_only_late_arriving_rows_restate_closed_month(spark, tmp_path):
    versions = [
        version(31, 40, customer="on time", subscription="a", updated=31),
        version(31, 40, mrr="2.5", customer="late", subscription="b", updated=32),
        version(32, 40, customer="next month", subscription="c", updated=32),
    ]
    restatements_df = jobs.kpi_restatements(
        spark, write_feeds(tmp_path, raw_subscriptions=versions), Settings(day(45))
    )
    assert rows(restatements_df, "date", "metric", "reported", "restated") == [
        (day(31), "daily_active_subscriptions", 1, 2),
        (day(31), "net_mrr_change", 10, Decimal("12.5")),
        (day(31), "new_subscriptions", 1, 2),
    ]
