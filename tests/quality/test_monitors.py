from decimal import Decimal

import pytest

from termwise.quality import anomalies
from tests.builders import (
    at,
    day,
    event,
    feeds,
    make_df,
    make_models,
    rows,
    spend,
    version,
)

METRIC_SCHEMA = "date date, metric string, value decimal(38,9)"


def test_anomaly_requires_more_than_three_standard_deviations(spark):
    cases = {
        "on the limit": ([9, 9, 10, 11, 11, 13], "normal"),
        "above": ([9, 9, 10, 11, 11, "13.000000001"], "spike"),
        "below": ([9, 9, 10, 11, 11, 6], "drop"),
        "flat": (["0.1"] * 6, "normal"),
        "off a flat line": ([10**15] * 5 + [10**15 - 1], "drop"),
        "too few": ([1, 1, 1, 99], "no_baseline"),
    }
    metric_rows = [
        (day(100 - 7 * weeks_ago), name, Decimal(value))
        for name, (series, _) in cases.items()
        for weeks_ago, value in enumerate(reversed(series))
    ]
    result_df = anomalies.detect_weekday_anomalies(
        make_df(spark, METRIC_SCHEMA, metric_rows)
    )
    findings = dict(rows(result_df.where(f"date = '{day(100)}'"), "metric", "finding"))
    assert findings == {name: finding for name, (_, finding) in cases.items()}


def test_large_spike_does_not_distort_its_baseline(spark):
    series = ["0.09", "0.09", "0.1", "0.11", "0.11", "1e15"]
    metric_rows = [
        (day(7 * week), "mrr", Decimal(value)) for week, value in enumerate(series)
    ]
    spikes_df = anomalies.detect_weekday_anomalies(
        make_df(spark, METRIC_SCHEMA, metric_rows)
    ).where("finding = 'spike'")
    assert rows(spikes_df, "baseline_mean", "baseline_stddev") == [
        pytest.approx((0.1, 0.01))
    ]


def test_day_with_no_rows_is_flagged_as_volume_drop(spark):
    input_feeds = feeds(
        spark,
        raw_events=[
            event(at(day_number)) for day_number in range(1, 41) if day_number != 38
        ],
    )
    assert rows(
        anomalies.detect_volume_anomalies(input_feeds, day(40)).where(
            "finding = 'drop'"
        ),
        "date",
    ) == [(day(38),)]


def test_only_overall_spend_gap_can_be_ongoing(spark):
    spend_df = make_models(
        spark, raw_marketing_spend=[spend(1, 5), spend(2, 0), spend(4, 5, "BRAND")]
    ).spend
    assert rows(anomalies.find_spend_gaps(spend_df, day(6))) == [
        ("all", None, day(2), day(3), 2, False),
        ("all", None, day(5), day(6), 2, True),
        ("campaign", "brand", day(2), day(3), 2, False),
    ]
