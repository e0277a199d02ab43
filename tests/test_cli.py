import pyarrow.parquet as pq
import pytest

from termwise.cli import main
from termwise.sources.feeds import SCHEMAS
from tests.builders import (
    at,
    day,
    event,
    payment,
    rows,
    spend,
    table,
    version,
    write_feeds,
)


@pytest.fixture
def data(tmp_path):
    data_dir = write_feeds(
        tmp_path / "feeds",
        raw_subscriptions=[version(1, 1, "trialing", updated=1)],
        raw_events=[event(at(1), "page_view")],
        raw_transactions=[payment(at(1))],
        raw_marketing_spend=[spend(1, 5)],
    )
    return ["--data-dir", data_dir]


@pytest.fixture
def place(warehouse):
    return ["--warehouse", warehouse.root]


def test_build_exits_with_one_only_if_check_fails(data, place, capsys):
    command = ["build", *data, *place, "--as-of", "2024-01-01", "--select"]
    assert (main([*command, "domain:billing"]), main(["health", *place])) == (0, 0)
    assert (main([*command, "domain:product"]), main(["health", *place])) == (1, 1)
    assert "accepted_values" in capsys.readouterr().out


def test_refresh_builds_from_stale_feeds_but_exits_with_one(
    data, place, warehouse, capsys
):
    assert (
        main(
            [
                "refresh",
                *data,
                *place,
                "--as-of",
                "2024-01-01",
                "--select",
                "layer:intermediate",
            ]
        )
        == 1
    )
    assert capsys.readouterr().out.count("passed") == 2
    assert warehouse.table("subscriptions_eod_enriched").read().count() == 1


@pytest.mark.parametrize(
    ("instant", "status"), [("2024-01-01T20:00", 0), ("2024-01-01T20:00-08:00", 1)]
)
def test_freshness_fails_on_errors_but_not_on_warnings(spark, data, instant, status):
    assert main(["freshness", *data, "--at", instant]) == status


def test_run_applies_settings_and_writes_job_result(data, place, warehouse):
    assert (
        main(
            [
                "run",
                "touch_log",
                *data,
                *place,
                "--as-of",
                "2024-01-01",
                "--timezone",
                "America/Lima",
            ]
        )
        == 0
    )
    assert rows(warehouse.table("reports/touch_log").read(), "event_date") == [
        (day(0),)
    ]


def test_snapshot_is_written_to_warehouse(data, place, warehouse):
    assert main(["snapshot", *data, *place]) == 0
    assert rows(
        warehouse.table("subscription_snapshot").read(), "valid_from", "valid_to"
    ) == [(at(1), None)]


def test_replaced_files_are_listed_as_unused(data, place, warehouse, capsys):
    main(["snapshot", *data, *place])
    (replaced_dir,) = {
        path.rsplit("/", 2)[0]
        for path in warehouse.table("subscription_snapshot").read().inputFiles()
    }
    main(["snapshot", *data, *place])
    capsys.readouterr()
    assert main(["unused", "subscription_snapshot", *place]) == 0
    assert capsys.readouterr().out.splitlines() == [
        replaced_dir.removeprefix("file://")
    ]


def test_stream_processes_available_data_and_terminates(place, warehouse, tmp_path):
    (tmp_path / "raw_events").mkdir()
    pq.write_table(
        table(SCHEMAS["raw_events"], [event(at(1))] * 2),
        tmp_path / "raw_events" / "one.parquet",
    )
    assert (
        main(
            [
                "stream",
                "live_events",
                *place,
                "--landing-dir",
                str(tmp_path),
                "--as-of",
                "2024-01-01",
            ]
        )
        == 0
    )
    assert warehouse.table("live_events").read().count() == 1
