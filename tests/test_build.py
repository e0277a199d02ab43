import pytest

from termwise import Settings
from termwise.models import attribution, end_of_day, lifecycle, metrics
from termwise.plans import catalog
from termwise.sources.tables import Table
from tests.builders import at, day, event, feeds, payment, rows, spend, version

SETTINGS = Settings(day(2))
TABLES = (end_of_day.NAME, lifecycle.NAME, attribution.MODEL_NAME, metrics.NAME)
# Start a trial on each day so that the conversion rate check also passes.
VALID_FEEDS = {
    "raw_subscriptions": [
        version(n, 2, "trialing", customer=f"c{n}", subscription=f"s{n}", updated=n)
        for n in (1, 2)
    ],
    "raw_events": [event(at(1))],
    "raw_transactions": [payment(at(2))],
    "raw_marketing_spend": [spend(1, 5)],
}
INVALID_FEEDS = {**VALID_FEEDS, "raw_events": [event(at(1)), event(at(1), "page_view")]}


def non_passing_outcomes(results_df):
    return dict(rows(results_df.where("outcome != 'passed'"), "model_name", "outcome"))


def table_versions(warehouse):
    return [warehouse.table(name).version for name in TABLES]


def test_resume_requires_matching_request(warehouse):
    requests = [("a", False), ("a", True), ("a", False), ("b", True)]
    assert [
        warehouse.begin_run(request, resume=resume) for request, resume in requests
    ] == [1, 1, 2, 3]


def test_finished_run_is_not_resumed_after_newer_run_starts(warehouse):
    warehouse.finish_run(warehouse.begin_run("a"))
    assert [warehouse.begin_run(request, resume=True) for request in "abab"] == [
        1,
        2,
        3,
        2,
    ]


def test_selectors():
    assert [model.name for model in catalog.select("layer:intermediate")] == [
        end_of_day.NAME,
        lifecycle.NAME,
    ]
    assert [model.name for model in catalog.select("domain:billing")] == [
        "stage_subscriptions",
        "stage_transactions",
    ]
    assert catalog.select("area:executive") == []
    assert {model.area for model in catalog.select("domain:sales")} == {"sales"}
    with pytest.raises(ValueError, match="layer:marts"):
        catalog.select("layer:gold")
