"""Tests for every corpus job against its brute-force or SQL reference, and on degenerate tables."""

import pyarrow.parquet as pq
import pytest
from duckdb import connect

from termwise.llm import definitions, jobs
from termwise.llm.__main__ import main
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import TABLE_SCHEMAS, collect_by_id

DEDUPLICATING_JOBS = (jobs.licenses, jobs.benchmark_contamination)


@pytest.fixture(params=["odd_corpus_dir", "sample_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def read_texts(data_dir, table_name="documents"):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table["text"].to_pylist(), strict=True))


def map_texts(data_dir, func):
    return {doc_id: func(text) for doc_id, text in read_texts(data_dir).items()}


@pytest.mark.parametrize(
    ("job", "find", "kinds"),
    [
        (
            jobs.personal_data,
            brute_force.personal_spans,
            ("email", "ip", "card", "phone"),
        ),
        (jobs.secrets, brute_force.secret_spans, ("assign", "access", "hex")),
    ],
)
def test_pii_and_secret_spans(spark, folder, job, find, kinds):
    actual = collect_by_id(
        job(spark, folder), *(f"n_{kind}" for kind in kinds), "base_sha256", "spans"
    )
    expected = map_texts(
        folder, lambda text: brute_force.span_report(find(text), kinds)
    )
    assert {doc_id: row[:-1] for doc_id, row in actual.items()} == expected
    for *_, digest, spans in actual.values():
        assert (
            brute_force.digest(
                ",".join(span for span in spans.split(",") if span.startswith(kinds))
            )
            == digest
        )


def test_core_license_phrases(spark, folder):
    actual = collect_by_id(
        jobs.licenses(spark, folder),
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        "base_labels",
    )
    assert actual == map_texts(folder, brute_force.core_licenses)


def test_rule_statistics(spark, folder):
    result = jobs.quality_verdicts(spark, folder)
    assert collect_by_id(result, *result.columns[1:7]) == map_texts(
        folder, brute_force.rule_statistics
    )
    assert result.where("base_failed AND kept").isEmpty()


def test_quality_scores_are_in_range_and_determine_prediction(spark, folder):
    checks = collect_by_id(
        jobs.quality_scores(spark, folder),
        "score BETWEEN 0 AND 1",
        "predicted = int(score >= 0.3D)",
    )
    assert checks == map_texts(folder, lambda _: (True, True))


def test_benchmark_contamination(spark, folder):
    expected = brute_force.expected_contamination(
        read_texts(folder), read_texts(folder, "benchmark")
    )
    assert collect_by_id(
        jobs.benchmark_contamination(spark, folder), "* EXCEPT (doc_id)"
    ) == {
        doc_id: (
            n_words,
            n_hits,
            len(item_ids),
            brute_force.digest(",".join(sorted(map(str, item_ids)))),
            n_hits > 0,
        )
        for doc_id, (n_words, n_hits, item_ids) in expected.items()
    }


def test_near_duplicate_groups(spark, folder):
    groups = collect_by_id(
        jobs.near_duplicate_groups(spark, folder), "n_shingles", "component_id"
    )
    assert groups == brute_force.find_duplicate_groups(read_texts(folder))


def test_repeated_passages(spark, folder):
    assert collect_by_id(
        jobs.repeated_passages(spark, folder), "* EXCEPT (doc_id)"
    ) == {
        doc_id: (n_words, n_removed, brute_force.digest(remaining_text))
        for doc_id, (n_words, n_removed, remaining_text) in brute_force.remove_repeats(
            read_texts(folder)
        ).items()
    }


def test_packed_chunks_cover_every_token_once_with_bounded_padding(spark, folder):
    chunks = jobs.packed_pieces(spark, folder).toArrow().to_pylist()
    _, *full_lengths = brute_force.validated_sequence_lengths(
        chunks, read_texts(folder), jobs.resolve_tokenizer_path()
    )
    assert 4096 - 16 <= min(full_lengths) <= max(full_lengths) <= 4096


@pytest.mark.parametrize(
    ("job", "query"),
    [
        (jobs.benchmark_contamination, definitions.BENCHMARK_CONTAMINATION),
        (jobs.near_duplicate_groups, definitions.NEAR_DUPLICATE_GROUPS),
        (jobs.repeated_passages, definitions.REPEATED_PASSAGES),
        (jobs.url_verdicts, definitions.MATCHED_URL_RULES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_matches_reference_sql(spark, folder, job, query):
    with connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        expected = connection.sql(query).to_arrow_table()
    assert_same_rows(job(spark, folder).select(expected.column_names), expected)


@pytest.mark.parametrize("job", jobs.JOBS)
def test_empty_input_returns_no_rows(spark, empty_corpus_dir, job):
    assert job(spark, empty_corpus_dir).collect() == []


@pytest.mark.parametrize("job", jobs.JOBS)
def test_handles_duplicate_rows_and_nulls_in_every_column(
    spark, repeated_corpus_dir, as_if_large, job
):
    ids = [row[0] for row in job(spark, repeated_corpus_dir).collect()]
    assert (len(ids), ids.count(None), ids.count(2)) == (
        5 if job in DEDUPLICATING_JOBS else 6,
        2,
        1,
    )


def test_cli_writes_output(spark, repeated_corpus_dir, tmp_path):
    main(
        [
            "repeated_passages",
            "--data-dir",
            repeated_corpus_dir,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert pq.read_table(tmp_path / "result").num_rows == 6
