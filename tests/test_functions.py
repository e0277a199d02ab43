from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from termwise import Settings
from termwise.functions.channels import channel_group, is_paid_campaign, is_paid_traffic
from termwise.functions.columns import flag, literal
from termwise.functions.dates import from_micros, hour_start, local_date, week_start
from termwise.functions.money import subtract_money, multiply_by_days
from termwise.functions.status import status_priority
from tests.builders import at, day, make_df, rows


def values(spark, *columns):
    return rows(
        spark.range(1).select(
            *(column.alias(f"c{index}") for index, column in enumerate(columns))
        )
    )[0]


def test_status_priority_ranks_unknown_and_null_last(spark):
    statuses = ["active", "trialing", "non_renewing", "cancelled", "paused", None]
    assert values(spark, *(status_priority(F.lit(status)) for status in statuses)) == (
        1,
        2,
        3,
        4,
        99,
        99,
    )


@pytest.mark.parametrize(
    ("tags", "paid"),
    [
        (("Google_Ads", None, None), True),
        (("climbing_blog", None, None), True),
        ((None, "unpaid_social", None), True),
        ((None, None, "spring_RETARGET"), True),
        ((None, None, "paid_social"), False),
        (("newsletter", "email", "spring"), False),
        ((None, None, None), False),
    ],
)
def test_is_paid_traffic_matches_substrings(spark, tags, paid):
    assert values(spark, is_paid_traffic(*map(F.lit, tags))) == (paid,)


def test_is_paid_campaign_matches_paid_substring(spark):
    campaigns = ("Unpaid_x", "spring", None)
    assert values(spark, *(is_paid_campaign(F.lit(name)) for name in campaigns)) == (
        True,
        False,
        False,
    )


def test_null_conditions_are_treated_as_false(spark):
    null_condition = F.lit(None).cast("boolean")
    assert values(
        spark, flag("1 < 2"), flag(null_condition), channel_group(null_condition)
    ) == (1, 0, "organic")


def test_dates_use_reporting_timezone_instead_of_session_timezone(spark, set_conf):
    set_conf("spark.sql.session.timeZone", "Asia/Kolkata")
    winter_ts = F.lit(at(1, 4.5))
    summer_ts = F.lit(at(183, 4.5))
    new_york_dates = [
        local_date(ts, "America/New_York") for ts in (winter_ts, summer_ts)
    ]
    assert values(spark, *new_york_dates, local_date(F.lit(at(1, 23)))) == (
        day(0),
        day(183),
        day(1),
    )
    assert values(spark, hour_start(winter_ts), week_start(F.lit(day(7)))) == (
        at(1, 4),
        day(1),
    )


def test_pre_epoch_timestamps_round_down(spark):
    assert values(spark, local_date(F.expr(literal(from_micros(-1))))) == (
        date(1969, 12, 31),
    )


def test_money_arithmetic_preserves_nine_decimal_places(spark):
    amounts_df = make_df(
        spark,
        "a decimal(38,9), b decimal(38,9)",
        [(Decimal("10.000000003"), Decimal("0.000000001"))],
    )
    result_df = amounts_df.select(
        subtract_money("a", "b").alias("difference"),
        multiply_by_days("a", F.lit(31)).alias("product"),
    )
    assert rows(result_df) == [(Decimal("10.000000002"), Decimal("310.000000093"))]


def test_literals_round_trip_through_sql(spark):
    constants = ("it's a \\ test", True, -3, day(1), at(1, 2, 3), None)
    assert values(spark, *(F.expr(literal(value)) for value in constants)) == constants


@pytest.mark.parametrize(
    "wrong",
    [{"timezone": "Nowhere/Land"}, {"attribution_days": -1}, {"ltv_window_days": 0}],
)
def test_settings_are_validated(wrong):
    with pytest.raises(ValueError):
        Settings(day(1), **wrong)


def test_months_back_sets_as_of_to_month_end():
    settings = Settings(date(2024, 3, 15))
    assert [settings.months_back(n).as_of for n in (0, 1, 3)] == [
        date(2024, 3, 15),
        date(2024, 2, 29),
        day(0),
    ]
