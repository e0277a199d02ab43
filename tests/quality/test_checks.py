import pytest
from termwise.quality.checks import (
    accepted_values,
    non_negative,
    not_null,
    run_checks,
    unique,
    unique_combination,
)
from tests.builders import make_df, rows

EXPECTED_FAILURES = {
    not_null("id"): 2,
    unique("id"): 1,
    unique_combination("id", "kind"): 2,
    accepted_values("kind", ["good"]): 2,
    non_negative("amount"): 1,
    not_null("always"): 0,
}


@pytest.fixture
def records(spark):
    input_rows = [
        ("a", "good", 1),
        ("a", "good", 0),
        ("a", "", None),
        ("", None, -1),
        (None, "Good", 1),
        (None, "Good", 1),
    ]
    return make_df(spark, "id string, kind string, amount int", input_rows).selectExpr(
        "*", "1 AS always"
    )


def test_run_checks_reports_failure_count_per_check(records):
    assert rows(run_checks(records, list(EXPECTED_FAILURES))) == sorted(
        (
            check.name,
            ",".join(check.columns),
            failure_count,
            "fail" if failure_count else "pass",
            6,
        )
        for check, failure_count in EXPECTED_FAILURES.items()
    )


def test_check_returns_one_row_per_failure(records):
    assert {
        check: check.failing(records).count() for check in EXPECTED_FAILURES
    } == EXPECTED_FAILURES
