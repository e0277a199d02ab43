from decimal import Decimal
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from termwise import Feeds
from termwise.models import jobs
from termwise.sources.feeds import SCHEMAS, feed_schema
from termwise.sources.intake import find_invalid_columns
from termwise.sources.scratch import new_scratch_path
from termwise.sources.seeds import load_seeds, read_seed
from tests.builders import at, day, event, feeds, make_df, rows, version

SEED_FILES = {
    "raw_customers": (
        "customer_id,signup_date,acquisition_channel,country\r\n"
        'c1,2024-01-02,"a, ""b""\nc",NA\r\n'
        " c2 ,,null,\r\n"
        'c3,,été,""\r\n'
    ),
    "raw_channel_spend": "spend_date,channel,spend_usd\n2024-01-01,search,5\n2024-01-01,search,5\n,,\n",
    "raw_subscription_events": (
        "event_id,customer_id,event_timestamp,event_type,plan_id,mrr_delta_usd,mrr_after_event_usd\n"
        "e1,c1,2024-01-01 02:00:00.000003,activation,basic,-1,0"
    ),
}


def test_dataframe_and_catalog_feeds_are_cast_to_declared_schema(spark):
    source_schema = "date string, campaign string, cost double, clicks int, impressions int, extra string"
    df = make_df(spark, source_schema, [("2024-01-01", "brand", 1.5, 2, 3, "x")])
    df.createOrReplaceGlobalTempView("ad_costs")
    for source in (
        Feeds.from_frames(raw_marketing_spend=df),
        Feeds.from_catalog(spark, "global_temp", {"raw_marketing_spend": "ad_costs"}),
    ):
        assert rows(source["raw_marketing_spend"]) == [
            (day(1), "brand", Decimal("1.5"), 2, 3)
        ]


@pytest.mark.parametrize(
    "instant",
    [
        at(1, 2, 3).replace(tzinfo=None),
        "2024-01-01 02:00:00.000003",
        "2024-01-01T03:00:00.000003+01:00",
    ],
)
def test_stages_parquet_feed_with_integer_ids_and_double_amounts(
    spark, tmp_path, set_conf, instant
):
    set_conf("spark.sql.session.timeZone", "Asia/Tokyo")
    record = {
        "TYPE": "Purchase",
        "amount": 0.1 + 0.2,
        "transaction_date": instant,
        "extra": 0,
    }
    record |= {"customer_id": 7, "transaction_id": 1}
    pq.write_table(
        pa.Table.from_pylist([record]), tmp_path / "raw_transactions.parquet"
    )
    staged_df = jobs.stage_transactions(spark, str(tmp_path))
    assert rows(staged_df) == [
        ("1", "7", at(1, 2, 3), day(1), Decimal("0.3"), "purchase")
    ]


def test_parquet_feed_raises_on_missing_column(spark, tmp_path):
    pq.write_table(
        pa.table({"spend_date": [day(1)], "channel": ["a"]}),
        tmp_path / "raw_channel_spend.parquet",
    )
    with pytest.raises(ValueError, match="spend_usd"):
        Feeds.open(spark, str(tmp_path))["raw_channel_spend"]


def test_reports_all_missing_or_uncastable_columns(spark):
    df = make_df(
        spark,
        "date int, cost string, clicks double, impressions double",
        [(7, None, 1.5, 2.0)],
    )
    assert find_invalid_columns(df, feed_schema("raw_marketing_spend")) == [
        "campaign",
        "clicks",
        "date",
    ]


def test_loaded_by_cuts_off_at_midnight_and_excludes_null_load_times(spark):
    loaded_feeds = feeds(
        spark,
        raw_events=[event(at(2, 0, -1)), event(at(2))],
        raw_subscriptions=[version(1, 2, updated=None)],
    ).loaded_by(day(1))
    assert rows(loaded_feeds["raw_events"], "event_timestamp") == [(at(2, 0, -1),)]
    assert loaded_feeds["raw_subscriptions"].isEmpty()


def test_load_seeds_preserves_text_and_is_idempotent(warehouse, tmp_path, set_conf):
    set_conf("spark.sql.session.timeZone", "Asia/Tokyo")
    for name, text in SEED_FILES.items():
        (tmp_path / f"{name}.csv").write_bytes(text.encode("utf-8-sig"))
    load_seeds(str(tmp_path), warehouse)
    assert load_seeds(str(tmp_path), warehouse).count() == 7
    assert rows(warehouse.table("raw_customers").read()) == [
        (" c2 ", None, "null", None),
        ("c1", day(2), 'a, "b"\nc', "NA"),
        ("c3", None, "été", None),
    ]
    assert rows(
        warehouse.table("raw_subscription_events").read(), "event_timestamp"
    ) == [(at(1, 2, 3),)]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_seed_preserves_quoted_line_breaks(spark, tmp_path, line_end):
    values = ["a\r\nb", "a\nb", "a\rb", "\r\n", "\r\na", "a\r\n", "a\r", '"\r\n"']
    quoted = ['"' + value.replace('"', '""') + '"' for value in values]
    lines = [
        "first,last",
        *(f"{field},{field}" for field in quoted),
        "plain,text",
        "empty,",
        "",
    ]
    (tmp_path / "seed.csv").write_bytes(line_end.join(lines).encode("utf-8-sig"))
    seed_df = read_seed(spark, str(tmp_path / "seed.csv"), "first string, last string")
    assert seed_df.collect() == [
        *((value, value) for value in values),
        ("plain", "text"),
        ("empty", None),
    ]


def test_read_seed_handles_different_line_endings_across_files(spark, tmp_path):
    assert rows(read_seed(spark, str(tmp_path), "note string")) == []
    (tmp_path / "sales [1] 100%.csv").write_bytes(b'note\r\n"a\r\nb"\r\n')
    (tmp_path / "support.csv").write_bytes(b'note\n"c\r\nd"\n')
    assert rows(read_seed(spark, str(tmp_path), "note string")) == [
        ("a\r\nb",),
        ("c\r\nd",),
    ]


# Both files are intentionally malformed: one has swapped columns, the other has text in a numeric column.
@pytest.mark.parametrize(
    "text",
    ["channel,spend_date,spend_usd\n,,1\n", "spend_date,channel,spend_usd\n,,much\n"],
)
def test_read_seed_raises_on_schema_mismatch(spark, tmp_path, text):
    (tmp_path / "seed.csv").write_text(text)
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_seed(
            spark, str(tmp_path / "seed.csv"), SCHEMAS["raw_channel_spend"]
        ).collect()


def fake_cluster_session(conf):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_scratch_path_uses_configured_checkpoint_dir():
    session = fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_scratch_path(session, "edges").startswith("hdfs:///shared/edges-")


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(fake_cluster_session({}), "edges")
