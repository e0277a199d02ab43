"""Tests for the corpus pipeline, per stage and end to end. The injected email address is synthetic."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

import corpus_pipeline
from termwise.llm import jobs
from termwise.llm.corpus import read_table, store
from tests.builders import rows
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    mutate_text,
    make_labelled_texts,
    prose,
    write_corpus,
)

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_handles_its_target_documents_and_preserves_clean_ones(
    spark, tmp_path
):
    texts, quality = make_labelled_texts(400)
    benchmark_text = prose(900, 20)
    pii_prefix = prose(901, 90)
    texts |= {
        500: None,
        501: texts[1],
        502: mutate_text(texts[199], 2, 0),
        503: f"{prose(902, 90)} {benchmark_text}",
        504: f"{pii_prefix} someone@example.com",
    }
    labels = [(doc_id, label, 0) for doc_id, label in quality.items()]
    data_dir = write_corpus(
        tmp_path,
        documents=texts.items(),
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )
    junk_ids = {doc_id for doc_id, label in quality.items() if not label}

    docs = read_table(spark, data_dir, "documents").withColumn(
        "n_chars", F.length("text").cast("long")
    )
    for stage, dropped_ids in zip(
        STAGES.values(), [{500, *junk_ids}, {501, 502}, {503}, set()], strict=False
    ):
        output_df = store(stage(spark, docs, data_dir), "stage")
        assert output_df.dtypes == docs.dtypes
        assert (
            collect_by_id(docs).keys() - collect_by_id(output_df).keys() == dropped_ids
        )
        docs = output_df
    expected = {doc_id: texts[doc_id] for doc_id in collect_by_id(docs)} | {
        504: f"{pii_prefix} [EMAIL]"
    }
    assert collect_by_id(docs, "text", "n_chars") == {
        doc_id: (text, len(text)) for doc_id, text in expected.items()
    }

    chunks = corpus_pipeline.run(spark, data_dir).toArrow().to_pylist()
    assert (
        max(
            brute_force.validated_sequence_lengths(
                chunks, expected, jobs.resolve_tokenizer_path()
            )
        )
        <= 4096
    )


@pytest.mark.parametrize(
    ("name", "count"), list(zip(STAGES, [5, 4, 5, 6, 6], strict=True))
)
def test_stage_handles_duplicate_rows_nulls_and_conflicting_columns(
    spark, repeated_corpus_dir, name, count
):
    docs = read_table(spark, repeated_corpus_dir, "documents")
    assert len(STAGES[name](spark, docs, repeated_corpus_dir).collect()) == count


def test_pipeline_handles_edge_case_and_very_long_texts(spark, odd_corpus_dir):
    assert rows(
        corpus_pipeline.run(spark, odd_corpus_dir), "count(DISTINCT doc_id) >= 100"
    ) == [(True,)]


def test_empty_corpus_returns_no_chunks(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).isEmpty()


def test_run_resumes_from_stage_that_failed_during_write(
    spark, repeated_corpus_dir, tmp_path, monkeypatch
):
    def failing_stage(spark, docs, sf_dir):
        return docs.withColumn("text", F.raise_error("cut short").cast("string"))

    with monkeypatch.context() as patch, pytest.raises(
        SparkRuntimeException, match="cut short"
    ):
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            list((STAGES | {"decontamination": failing_stage}).items()),
        )
        corpus_pipeline.run_resumable(spark, repeated_corpus_dir, str(tmp_path))
    resumed_df = corpus_pipeline.run_resumable(
        spark, repeated_corpus_dir, str(tmp_path)
    )

    assert [len(list(tmp_path.glob(f"{name}-*"))) for name in STAGES] == [1, 1, 2, 1, 1]
    columns = ("doc_id", "start", "length", "ids_crc32")
    assert (
        rows(resumed_df, *columns)
        == rows(corpus_pipeline.run(spark, repeated_corpus_dir), *columns)
        != []
    )


def test_rejects_reusing_output_dir_for_other_input(
    spark, empty_corpus_dir, repeated_corpus_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("decontamination", STAGES["decontamination"])]
    )
    assert corpus_pipeline.run_resumable(
        spark, empty_corpus_dir, str(tmp_path)
    ).isEmpty()
    with pytest.raises(ValueError, match="holds a run over"):
        corpus_pipeline.run_resumable(spark, repeated_corpus_dir, str(tmp_path))
