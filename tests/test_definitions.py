"""Tests that every job with a reference SQL definition returns exactly the same rows as that query."""

import inspect
from datetime import date

import pytest
from termwise.definitions import NAMES, render_definition
from termwise.registry import JOBS
from tests.compare import assert_same_rows, run_sql

JOBS_WITH_DEFINITIONS = sorted(NAMES.intersection(JOBS))


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
def test_job_matches_sql_on_realistic_feeds(spark, sample_dir, name):
    assert_same_rows(
        JOBS[name](spark, sample_dir), run_sql(render_definition(name), sample_dir)
    )


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
def test_job_matches_sql_on_edge_case_feeds_with_hot_keys_in_non_utc_session(
    spark, tangled_dir, as_if_large, set_conf, name
):
    set_conf("spark.sql.session.timeZone", "Pacific/Auckland")
    assert_same_rows(
        JOBS[name](spark, tangled_dir), run_sql(render_definition(name), tangled_dir)
    )


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
def test_job_matches_sql_on_empty_feeds(spark, empty_dir, name):
    assert_same_rows(
        JOBS[name](spark, empty_dir), run_sql(render_definition(name), empty_dir)
    )


def test_drift_audit_reads_merged_table_and_raises_if_missing(
    spark, tangled_dir, warehouse
):
    audit = JOBS["incremental_drift_audit"]
    assert any(
        "/subscriptions_eod_status/data/" in path
        for path in audit(spark, tangled_dir).inputFiles()
    )
    with pytest.raises(FileNotFoundError):
        audit(spark, tangled_dir, warehouse_dir=warehouse.root)


def test_every_job_requires_only_spark_and_data_dir_and_has_docstring():
    for job in JOBS.values():
        parameters = inspect.signature(job).parameters.values()
        assert [param.name for param in parameters if param.default is param.empty] == [
            "spark",
            "data_dir",
        ]
        assert job.__doc__
