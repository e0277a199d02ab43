import pytest

from termwise import Feeds
from termwise.models import snapshot
from tests.builders import at, feeds, rows, version
from tests.compare import assert_same_rows


@pytest.fixture
def take(spark, warehouse):
    def run_snapshot(day_number, *versions, **options):
        table = warehouse.table(snapshot.NAME, snapshot.LAYOUT)
        snapshot.apply_snapshot(
            table,
            feeds(spark, raw_subscriptions=versions)["raw_subscriptions"],
            at(day_number),
            **options
        )
        return rows(table.read(), "version_no", "mrr", "valid_from", "valid_to")

    return run_snapshot


def test_snapshot_tracks_update_delete_and_reinsert(take):
    original = version(1, 9, mrr=10, updated=1)
    updated = version(1, 9, mrr=20, updated=15)
    assert take(10, original) == [(1, 10, at(1), None)]
    assert take(20, original, updated) == [
        (1, 10, at(1), at(15)),
        (2, 20, at(15), None),
    ]
    assert take(30) == [(1, 10, at(1), at(15)), (2, 20, at(15), at(30))]
    after_reinsert = take(40, updated)
    assert after_reinsert == [
        (1, 10, at(1), at(15)),
        (2, 20, at(15), at(30)),
        (3, 20, at(15), None),
    ]
    assert take(40, updated) == after_reinsert


@pytest.mark.parametrize("stamp", [5, 4, None])
def test_snapshot_ignores_changes_without_newer_timestamp(take, stamp):
    assert take(10, version(1, 9, mrr=10, updated=5)) == take(
        20, version(1, 9, mrr=20, updated=stamp)
    )


def test_missing_subscriptions_stay_open_when_close_missing_is_false(take):
    assert take(10, version(1, 9)) == take(20, close_missing=False)


def test_incremental_snapshots_match_full_history_rebuild(
    spark, tangled_dir, warehouse
):
    exports_df = Feeds.from_folder(spark, tangled_dir)["subscription_exports"]
    for available_df in (exports_df.where("year(exported_at) = 2024"), exports_df):
        table = warehouse.table(snapshot.NAME, snapshot.LAYOUT)
        snapshot.snapshot_pending_exports(table, available_df)
    assert table.version == 4
    assert_same_rows(
        table.read().drop("is_latest", "scd_id"),
        snapshot.build_history_from_exports(exports_df),
    )
