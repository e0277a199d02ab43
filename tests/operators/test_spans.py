"""Tests for the span operators against a day-by-day reference implementation."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from random import Random

import pytest

from termwise.operators import spans
from termwise.operators.merge import merge_spans
from tests.builders import day, make_df, sort_records, rows

SPAN_SCHEMA = "key string, value int, first_date date, last_date date"
DAY_SCHEMA = "key string, value int, date date"


@pytest.fixture(scope="module")
def records():
    """Generate overlapping spans of varying length around the Unix epoch, where day numbers change sign."""
    rng = Random(7)
    starts = [date(1970, 1, 1) + timedelta(rng.randint(-130, 130)) for _ in range(60)]
    lengths = [timedelta(rng.choice([0, 1, 6, 7, 55, 56, 57, 130])) for _ in starts]
    keys = rng.choices(["a", "a", "b", None], k=len(starts))
    return [
        (key, rng.randint(1, 9), start, start + length)
        for key, start, length in zip(keys, starts, lengths)
    ]


@pytest.fixture(scope="module")
def covering(records):
    """Map each (key, date) pair to the values of the spans that cover it."""
    values_by_key_date = defaultdict(list)
    for key, value, first_date, last_date in records:
        for offset in range((last_date - first_date).days + 1):
            values_by_key_date[key, first_date + timedelta(offset)].append(value)
    return values_by_key_date


@pytest.mark.parametrize(
    "reshape",
    [
        lambda df: spans.from_day_bitmaps(spans.to_day_bitmaps(df)),
        lambda df: spans.repartition_by_week(df, "key"),
    ],
    ids=["day sets", "weeks"],
)
def test_splitting_spans_preserves_daily_rows(spark, records, covering, reshape):
    daily_df = spans.explode_days(reshape(make_df(spark, SPAN_SCHEMA, records)))
    assert rows(daily_df, "key", "date", "value") == sort_records(
        (*key, v) for key, values in covering.items() for v in values
    )


def test_resolve_overlaps_keeps_max_value_per_day(spark, records, covering):
    resolved_df = spans.explode_days(
        spans.resolve_overlaps(make_df(spark, SPAN_SCHEMA, records), ["key"], "value")
    )
    assert rows(resolved_df, "key", "date", "value") == sort_records(
        (*key, max(values)) for key, values in covering.items()
    )


@pytest.mark.parametrize("hot", ["false", "key <=> 'a'", "true"])
def test_rank_per_day_is_independent_of_hot_keys(spark, records, covering, hot):
    ranked_df = spans.rank_per_day(
        make_df(spark, SPAN_SCHEMA, records), "key", "value", hot=hot
    )
    assert rows(ranked_df, "key", "date", "rank", "value", "rivals") == sort_records(
        (*key, rank, value, len(values))
        for key, values in covering.items()
        for rank, value in enumerate(sorted(values, reverse=True), start=1)
    )


def test_count_distinct_per_day_excludes_null_keys(spark, records, covering):
    expected = Counter()
    for key, covered_date in covering:
        expected[covered_date] += key is not None
    assert rows(
        spans.count_distinct_per_day(
            make_df(spark, SPAN_SCHEMA, records), "key", {"n": "days"}
        )
    ) == sorted(expected.items())


def test_sum_per_day_matches_daily_totals(spark, records, covering):
    totals_df = spans.sum_per_day(
        make_df(spark, SPAN_SCHEMA, records), ["key"], {"total": "value"}
    ).where("total > 0")
    expected = sort_records((*key, sum(values)) for key, values in covering.items())
    assert rows(spans.explode_days(totals_df), "key", "date", "total") == expected


def test_collapse_days_splits_on_gaps_and_value_changes_and_never_merges_null_keys(
    spark,
):
    keyed_rows = [
        ("a", 1, day(1)),
        ("a", 1, day(2)),
        ("a", 1, day(2)),
        ("a", 2, day(3)),
        ("a", 1, day(4)),
    ]
    null_key_rows = [(None, 1, day(1)), (None, 1, day(1)), (None, 1, day(2))]
    assert rows(
        spans.collapse_days(
            make_df(spark, DAY_SCHEMA, keyed_rows + null_key_rows), "key"
        )
    ) == [
        (None, 1, day(1), day(1)),
        (None, 1, day(1), day(1)),
        (None, 1, day(2), day(2)),
        ("a", 1, day(1), day(2)),
        ("a", 1, day(4), day(4)),
        ("a", 2, day(3), day(3)),
    ]


def test_merge_spans_upserts_without_deleting_rows_or_matching_null_keys(spark):
    target_df = make_df(
        spark, SPAN_SCHEMA, [("a", 1, day(1), day(2)), (None, 1, day(2), day(2))]
    )
    source_df = make_df(
        spark, SPAN_SCHEMA, [("a", 2, day(2), day(3)), (None, 2, day(2), day(2))]
    )
    assert rows(
        spans.explode_days(merge_spans(target_df, source_df, ["key"])),
        "key",
        "date",
        "value",
    ) == [
        (None, day(2), 1),
        (None, day(2), 2),
        ("a", day(1), 1),
        ("a", day(2), 2),
        ("a", day(3), 2),
    ]


def test_find_duplicate_days_counts_exactly_and_treats_nulls_as_equal(
    spark, records, covering
):
    null_dates_df = make_df(
        spark, DAY_SCHEMA, [("a", 1, None), ("a", 2, None), ("b", 1, None)]
    )
    daily_df = (
        spans.explode_days(make_df(spark, SPAN_SCHEMA, records))
        .select(*null_dates_df.columns)
        .union(null_dates_df)
    )
    expected = [
        (*key, len(values)) for key, values in covering.items() if len(values) > 1
    ]
    assert rows(spans.find_duplicate_days(daily_df, ["key"])) == sort_records(
        [("a", None, 2), *expected]
    )
