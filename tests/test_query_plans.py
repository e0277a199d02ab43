"""Tests for physical plan properties that determine performance at scale."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from termwise import Models
from termwise.models import end_of_day
from termwise.quality import jobs
from termwise.registry import JOBS
from termwise.settings import DEFAULT_SETTINGS


@pytest.fixture
def plan(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.fixture
def models(spark, sample_dir, as_if_large):
    return Models.open(spark, sample_dir, DEFAULT_SETTINGS)


def parse_plan_operators(plan_text):
    """Return the operator names in a formatted plan, from the scan upwards."""
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


@pytest.mark.parametrize("name", ["enriched_days", "user_attribution", "daily_kpis"])
def test_core_models_avoid_python_udfs_and_cartesian_joins(models, plan, name):
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", plan(getattr(models, name))
    )


def test_lifecycle_windows_reuse_state_selection_shuffle(models, plan):
    assert (
        parse_plan_operators(plan(models.enriched_days)).count("Exchange")
        == parse_plan_operators(plan(models.states)).count("Exchange")
        == 2
    )


def test_spans_are_exploded_into_days_after_last_shuffle(models, plan):
    operators = [
        op
        for op in parse_plan_operators(
            plan(end_of_day.expand_days_for_write(models.states))
        )
        if op in ("Exchange", "Generate")
    ]
    assert operators[-2:] == ["Exchange", "Generate"]


def test_load_cutoff_filter_is_pushed_down(models, plan):
    assert re.search(
        r"PushedFilters: .*LessThan\(updated_at", plan(models.months_back(1).states)
    )


def test_term_end_filter_is_pushed_down_for_recent_spans(models, plan):
    recent_spans_df = end_of_day.build_state_spans(
        models.subscriptions,
        DEFAULT_SETTINGS.as_of,
        since=DEFAULT_SETTINGS.months_back(2).as_of,
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(current_term_end", plan(recent_spans_df)
    )


def test_source_freshness_reads_one_column_per_feed(spark, sample_dir, plan):
    columns = re.findall(
        r"ReadSchema: struct<(\w+):\w+>", plan(jobs.source_freshness(spark, sample_dir))
    )
    assert columns == ["event_timestamp", "updated_at", "transaction_date", "date"]


@pytest.mark.parametrize(
    "name",
    ["multi_purchase_attribution", "purchases_with_snapshot_state", "model_checks"],
)
def test_feeds_with_hot_keys_are_scanned_once_excluding_single_column_scans(
    spark, tangled_dir, as_if_large, set_conf, monkeypatch, name
):
    set_conf("spark.sql.maxMetadataStringLength", "10000")
    captured_dfs = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: (
            captured_dfs.append(writer._df),
            original_write(writer, path),
        ),
    )
    captured_dfs.append(JOBS[name](spark, tangled_dir))

    plans = "".join(
        df._jdf.queryExecution().sparkPlan().toString() for df in captured_dfs
    )
    scans = re.findall(
        rf"{re.escape(tangled_dir)}/(\w+)\.parquet.*ReadSchema: struct<(.*)>", plans
    )
    multi_column_scan_counts = Counter(
        feed for feed, read_schema in scans if read_schema.count(":") > 1
    )
    assert set(multi_column_scan_counts.values()) == {1}
