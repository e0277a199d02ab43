"""Tests that each streaming table matches its batch model over the full input, regardless of arrival order."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from termwise import Models
from termwise.abuse import signals
from termwise.marts.product import compute_hourly_funnel
from termwise.settings import DEFAULT_SETTINGS
from termwise.sources.feeds import SCHEMAS
from termwise.sources.tables import Table
from termwise.streaming.attribution import UserAttribution
from termwise.streaming.billing import EndOfDay, Purchases, SubscriptionState
from termwise.streaming.events import HourlyFunnel, StagedEvents
from termwise.streaming.trials import TrialVelocity
from tests.builders import (
    at,
    day,
    event,
    make_models,
    payment,
    rows,
    signup,
    table,
    version,
)
from tests.compare import assert_same_rows
from tests.tangled import generate_edge_case_feeds


def newest_with_history(batch):
    history_df = (
        batch.feeds["raw_subscriptions"]
        .groupBy("subscription_id")
        .agg(
            F.expr("min(current_term_start) AS first_term_start"),
            F.expr("count_if(lower(status) = 'trialing') > 0 AS ever_trialing"),
        )
    )
    return batch.newest_versions.withColumn("status", F.lower("status")).join(
        history_df, "subscription_id"
    )


BATCH_EQUIVALENTS = {
    StagedEvents: lambda batch: batch.events,
    HourlyFunnel: lambda batch: compute_hourly_funnel(batch.touches),
    Purchases: lambda batch: batch.purchases,
    SubscriptionState: newest_with_history,
    EndOfDay: lambda batch: batch.customer_days,
    UserAttribution: lambda batch: batch.user_attribution,
    TrialVelocity: lambda batch: signals.find_device_bursts(
        signals.get_device_signups(batch.feeds["raw_trial_signups"])
    ),
}


@pytest.mark.parametrize("kind", BATCH_EQUIVALENTS)
def test_out_of_order_stream_matches_batch_despite_crash_before_checkpoint(
    spark, warehouse, tangled_dir, tmp_path, kind
):
    for feed in kind.reads:
        (tmp_path / feed).mkdir()
        for file_index in range(3):
            arrow_table = table(
                SCHEMAS[feed], generate_edge_case_feeds(seed=1)[feed][file_index::3]
            )
            pq.write_table(arrow_table, tmp_path / feed / f"{file_index}.parquet")

    class CrashingSink(kind):
        def apply(self, batch):
            super().apply(batch)
            if self.table.version == 2:
                raise InterruptedError

    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        CrashingSink(warehouse, DEFAULT_SETTINGS).watch(
            str(tmp_path), maxFilesPerTrigger=1
        ).awaitTermination()
    sink = kind(warehouse, DEFAULT_SETTINGS)
    query = sink.watch(str(tmp_path), maxFilesPerTrigger=1)
    query.awaitTermination()

    assert [progress.batchId for progress in query.recentProgress] == [1, 2]
    assert_same_rows(
        sink.read(),
        BATCH_EQUIVALENTS[kind](Models.open(spark, tangled_dir, DEFAULT_SETTINGS)),
    )


def test_restated_purchase_is_reattributed(spark, warehouse):
    sink = UserAttribution(warehouse, DEFAULT_SETTINGS)

    def apply_and_read_attribution(**batch):
        sink.apply(make_models(spark, **batch))
        return rows(sink.read(), "customer_id", "purchase_source")

    visits = [
        event(at(1), source="first"),
        event(at(50), source="early"),
        event(at(100), source="late"),
    ]
    assert apply_and_read_attribution(raw_transactions=[payment(at(51))]) == []
    assert apply_and_read_attribution(raw_events=visits) == [("c", "early")]
    assert apply_and_read_attribution(raw_transactions=[payment(at(101))]) == [
        ("c", "late")
    ]
    assert apply_and_read_attribution(
        raw_transactions=[payment(at(102), customer="somebody else")]
    ) == [("c", None)]


@pytest.mark.parametrize("victim", ["attribution", "events", "purchases", "owners"])
def test_attribution_recovers_from_failure_between_table_writes(
    spark, warehouse, monkeypatch, victim
):
    visits = [event(at(1), source="forum"), event(at(2), source="blog", user="d")]
    UserAttribution(warehouse, DEFAULT_SETTINGS).apply(
        make_models(spark, raw_events=visits, raw_transactions=[payment(at(3))])
    )
    restated_batch = make_models(spark, raw_transactions=[payment(at(4), customer="d")])
    original_write_files = Table.write_files

    def write_files_or_fail(target_table, df, output_dir):
        if target_table.path.endswith(victim):
            raise InterruptedError
        original_write_files(target_table, df, output_dir)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "write_files", write_files_or_fail)
        UserAttribution(warehouse, DEFAULT_SETTINGS).apply(restated_batch)
    sink = UserAttribution(warehouse, DEFAULT_SETTINGS)
    sink.apply(restated_batch)
    assert rows(sink.read(), "customer_id", "purchase_source") == [
        ("c", None),
        ("d", "blog"),
    ]


def count_rows_written(spark, sink, batch):
    """Apply a batch, assert that the sink's existing files are retained, and return the number of rows appended."""
    files_before = set(sink.table.read().inputFiles())
    sink.apply(batch)
    files_after = set(sink.table.read().inputFiles())
    assert files_before <= files_after
    return (
        spark.read.parquet(*files_after - files_before).count()
        if files_after - files_before
        else 0
    )


@pytest.mark.parametrize(
    "kind", [Purchases, SubscriptionState, EndOfDay, UserAttribution, TrialVelocity]
)
def test_replay_writes_no_rows_and_compaction_preserves_data(spark, warehouse, kind):
    sink = kind(warehouse, DEFAULT_SETTINGS, buckets=2)
    feeds = generate_edge_case_feeds(seed=1)
    for batch_index in range(2):
        sink.apply(
            make_models(
                spark, **{feed: feeds[feed][batch_index::2] for feed in kind.reads}
            )
        )
    assert (
        count_rows_written(
            spark,
            sink,
            make_models(spark, **{feed: feeds[feed][::3] for feed in kind.reads}),
        )
        == 0
    )

    before_compaction = sink.read().toArrow()
    sink.rows.compact(max_writes=1)
    assert_same_rows(sink.read(), before_compaction)
    assert sink.table.read().count() == before_compaction.num_rows


def test_late_version_writes_only_changed_customer_days(spark, warehouse):
    sink = EndOfDay(warehouse, DEFAULT_SETTINGS.on(day(3)))
    sink.apply(
        make_models(
            spark,
            raw_subscriptions=[
                version(1, 3),
                version(3, 3, mrr=100),
                version(1, 3, customer="d"),
            ],
        )
    )
    assert (
        count_rows_written(
            spark,
            sink,
            make_models(spark, raw_subscriptions=[version(2, None, mrr=99)]),
        )
        == 1
    )
    assert rows(sink.read().where("customer_id = 'c'"), "date", "mrr") == [
        (day(1), 10),
        (day(2), 99),
        (day(3), 100),
    ]


def test_key_lookup_reads_only_matching_bucket(spark, warehouse):
    sink = Purchases(warehouse, DEFAULT_SETTINGS)
    sink.apply(
        make_models(
            spark,
            raw_transactions=[payment(at(1), transaction=f"t{n}") for n in range(50)],
        )
    )
    fetched_df = sink.rows.fetch(spark.sql("SELECT 't7' AS transaction_id"))
    assert (rows(fetched_df, "transaction_id"), len(fetched_df.inputFiles())) == (
        [("t7",)],
        1,
    )


def test_open_terms_are_extended_when_as_of_date_advances(spark, warehouse):
    EndOfDay(warehouse, DEFAULT_SETTINGS.on(day(2))).apply(
        make_models(spark, raw_subscriptions=[version(1, None)])
    )
    restarted_sink = EndOfDay(warehouse, DEFAULT_SETTINGS.on(day(4)))
    restarted_sink.apply(make_models(spark))
    assert rows(restarted_sink.read(), "date") == [(day(n),) for n in (1, 2, 3, 4)]


def test_late_signup_merges_two_sessions(spark, warehouse):
    sink = TrialVelocity(warehouse, DEFAULT_SETTINGS)
    signups = [signup(n, f"c{n}", at(1 + 2 * (n // 2)), device="d") for n in range(4)]
    sink.apply(make_models(spark, raw_trial_signups=signups))
    assert sink.read().count() == 2
    sink.apply(
        make_models(spark, raw_trial_signups=[signup(9, "c0", at(2), device="d")])
    )
    assert rows(sink.read()) == [("d", at(1), at(3), 5, 4)]
