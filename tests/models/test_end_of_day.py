import pytest

from termwise import Settings
from termwise.models import end_of_day
from termwise.sources.tables import Table
from tests.builders import day, make_models, rows, version


def test_terms_include_start_and_end_dates_and_are_capped_at_as_of_date(spark):
    terms = {
        "closed": (1, 3),
        "open": (8, None),
        "long": (9, 9000),
        "future": (11, 12),
        "reversed": (3, 2),
        "never started": (None, 2),
    }
    versions = [
        version(*term, customer=customer_id) for customer_id, term in terms.items()
    ]
    daily_df = make_models(spark, as_of=10, raw_subscriptions=versions).customer_days
    expected = {"closed": (1, 2, 3), "long": (9, 10), "open": (8, 9, 10)}
    assert rows(daily_df, "customer_id", "date") == [
        (customer_id, day(n))
        for customer_id, day_numbers in expected.items()
        for n in day_numbers
    ]


def test_overlapping_versions_rank_by_status_mrr_update_time_and_subscription_id(spark):
    ranked_pairs = [
        (
            {"status": "active", "mrr": 1},
            {"status": "cancelled", "mrr": 9, "updated": 5},
        ),
        ({"status": "trialing"}, {"status": "non_renewing"}),
        ({"status": "cancelled"}, {"status": "paused", "mrr": 99}),
        ({"mrr": 11}, {"mrr": 10, "updated": 5}),
        ({"mrr": -1}, {"mrr": None}),
        ({"updated": 2}, {"updated": 1, "subscription": "z"}),
        ({"subscription": "s2"}, {"subscription": "s10"}),
    ]
    versions = [
        version(1, 1, customer=str(index), plan=plan, **overrides)
        for index, pair in enumerate(ranked_pairs)
        for plan, overrides in zip(("first", "second"), pair, strict=True)
    ]
    assert rows(
        make_models(spark, raw_subscriptions=versions).customer_days, "plan_id"
    ) == [("first",)] * len(ranked_pairs)


def test_lower_priority_version_applies_on_non_overlapping_days(spark):
    versions = [version(1, 4, "cancelled"), version(2, 3, "active")]
    daily_df = make_models(spark, raw_subscriptions=versions).customer_days
    assert [status for _, status in rows(daily_df, "date", "status")] == [
        "cancelled",
        "active",
        "active",
        "cancelled",
    ]


def test_flags_are_null_only_when_status_is_null(spark):
    versions = [
        version(n, n, status)
        for n, status in enumerate([None, "paused", "non_renewing", "trialing"])
    ]
    assert rows(
        make_models(spark, raw_subscriptions=versions).customer_days,
        "status",
        "is_active",
        "is_trial",
    ) == [
        (None, None, None),
        ("non_renewing", True, False),
        ("paused", False, False),
        ("trialing", False, True),
    ]


@pytest.fixture
def merge(spark, warehouse):
    def run_merge(versions, as_of, **options):
        table = warehouse.table(end_of_day.NAME, end_of_day.LAYOUT)
        settings = Settings(day(as_of), merge_lookback_days=1)
        end_of_day.merge_recent(
            table,
            make_models(spark, raw_subscriptions=versions).subscriptions,
            settings,
            **options,
        )
        return table.read()

    return run_merge


def test_merge_updates_only_rows_in_lookback_window(merge):
    merge([version(1, 5, mrr=10)], as_of=3)
    assert [
        mrr for _, mrr in rows(merge([version(1, 5, mrr=5)], as_of=4), "date", "mrr")
    ] == [10, 5, 5, 5]


def test_merge_retains_rows_missing_from_source(merge):
    merge([version(1, 3)], as_of=3)
    assert rows(merge([], as_of=4), "date") == [(day(1),), (day(2),), (day(3),)]


def test_merge_reinserts_null_customer_rows_only_for_new_run_id(merge):
    versions = [version(1, 1, customer=None), version(1, 1)]
    assert [
        merge(versions, as_of=1, run_id=run_id).count() for run_id in (1, 1, 2)
    ] == [2, 2, 3]


def test_interrupted_merge_leaves_table_unchanged_and_can_be_retried(
    merge, warehouse, monkeypatch
):
    rows_before = rows(merge([version(1, 5, mrr=10)], as_of=3, run_id=1))
    original_write_files = Table.write_files

    def fail_after_partial_write(table, df, output_dir):
        original_write_files(table, df.where(f"date = '{day(5)}'"), output_dir)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "write_files", fail_after_partial_write)
        merge([version(1, 5, mrr=5)], as_of=5, run_id=2)
    assert rows(warehouse.table(end_of_day.NAME).read()) == rows_before
    merged_df = merge([version(1, 5, mrr=5)], as_of=5, run_id=2)
    assert [mrr for _, mrr in rows(merged_df, "date", "mrr")] == [10, 5, 5, 5, 5]


def test_merge_adds_and_drops_columns_without_backfill(merge):
    merge([version(1, 3)], as_of=3, columns=["customer_id", "date", "mrr"])
    merged_df = merge(
        [version(1, 3)], as_of=3, columns=["customer_id", "date", "is_trial"]
    )
    assert rows(merged_df) == [
        ("c", day(1), None),
        ("c", day(2), False),
        ("c", day(3), False),
    ]
