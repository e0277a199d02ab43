"""Tests for order-dependent operators: running aggregates, sessionization and point-in-time lookups."""

from random import Random

import pytest
from pyspark.sql import functions as F

from termwise.operators.intervals import point_in_time_lookup
from termwise.operators.running import RunningAggregate, with_running_aggregates
from termwise.operators.sessions import with_session_start
from tests.builders import at, make_df, sort_records, rows

RUNNING_AGGREGATES = {
    "sum_so_far": RunningAggregate("sum", "value"),
    "max_before": RunningAggregate("max", "value", "before"),
    "sum_of_all": RunningAggregate("sum", "value", "all"),
}


@pytest.mark.parametrize("hot", ["false", "key <=> 'a'", "true", None])
def test_running_aggregates_match_reference_implementation(spark, as_if_large, hot):
    rng = Random(3)
    records = [
        (rng.choice(["a", "a", "b", None]), step, rng.choice([None, None, -2, 5]))
        for step in range(120)
    ]
    expected = []
    for key, step, value in records:
        non_null = [(s, v) for k, s, v in records if k == key and v is not None]
        running_values = [v for s, v in non_null if s <= step]
        prior_max = max((v for s, v in non_null if s < step), default=None)
        expected.append(
            (
                key,
                step,
                value,
                sum(running_values) if running_values else None,
                prior_max,
                sum(v for _, v in non_null),
            )
        )

    df = make_df(spark, "key string, step int, value int", records)
    assert rows(
        with_running_aggregates(df, ["key"], ["step"], RUNNING_AGGREGATES, hot=hot)
    ) == sort_records(expected)


@pytest.mark.parametrize(
    "step",
    ["id", "IF(id < 50, id, 50)", "0"],
    ids=["evenly", "in a burst", "all at once"],
)
def test_hot_key_is_detected_and_split_across_partitions(
    spark, as_if_large, eight_tasks, step
):
    df = spark.range(2000).selectExpr("'a' AS key", f"{step} AS step", "1 AS value")
    result_df = with_running_aggregates(df, ["key"], ["step"], RUNNING_AGGREGATES)
    partition_counts_df = result_df.groupBy(F.spark_partition_id()).agg(
        F.count("sum_so_far").alias("rows")
    )
    assert max(rows(partition_counts_df, "rows")) < (500,)
    assert sorted(rows(result_df, "sum_so_far", "sum_of_all")) == [
        (n, 2000) for n in range(1, 2001)
    ]


def test_session_continues_when_gap_equals_threshold(spark):
    timestamps = [at(1, 23), at(2, 23), at(3, 23, 1), at(3, 23, 1), at(4, 5)]
    df = make_df(spark, "key string, seen timestamp", [("a", ts) for ts in timestamps])
    session_starts = rows(
        with_session_start(df, "key", "seen", gap_hours=24), "session_start"
    )
    assert session_starts == [(at(1, 23),)] * 2 + [(at(3, 23, 1),)] * 3


@pytest.mark.parametrize("hot", ["false", "true"])
def test_point_in_time_lookup_matches_range_join(spark, hot):
    rng = Random(5)
    timestamps = [
        None,
        *(
            at(days, micros=micros)
            for days in (-30_000, 1, 2, 400)
            for micros in range(4)
        ),
    ]
    keys = ["a", "b", None]
    points = [(key, ts) for key in (*keys, "unlisted") for ts in timestamps]
    intervals = [
        (rng.choice(keys), *rng.choices(timestamps, k=2), value) for value in range(90)
    ]

    def get_matching_values(key, ts):
        return [
            value
            for interval_key, start, end, value in intervals
            if None not in (key, ts, start)
            and interval_key == key
            and start <= ts
            and (not end or ts < end)
        ]

    result_df = point_in_time_lookup(
        make_df(spark, "key string, instant timestamp", points),
        make_df(
            spark,
            "key string, valid_from timestamp, valid_to timestamp, value int",
            intervals,
        ),
        "key",
        "instant",
        "value",
        hot,
    )
    expected = [
        (
            *point,
            len(get_matching_values(*point)),
            max(get_matching_values(*point), default=None),
        )
        for point in points
    ]
    assert rows(result_df) == sort_records(expected)
