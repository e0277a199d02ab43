"""Jobs that run each operator on a directory of tables and return a compact report.

The directory contains `documents` and, where a job needs them, `labels`, `benchmark` and `pages`.
Long outputs are reported as hashes, so two runs can be compared without storing their full text.
"""

from __future__ import annotations

import os
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwise.functions.columns import one_of
from termwise.llm.corpus import read_table
from termwise.llm.decontamination import find_contamination
from termwise.llm.jaccard_join import JaccardJoin
from termwise.llm.license_templates import CORE_PHRASES
from termwise.llm.licenses import find_licenses
from termwise.llm.packing import pack_documents
from termwise.llm.personal_data import SEED_PATTERNS, find_personal_data
from termwise.llm.quality_ranking import score_quality
from termwise.llm.quality_rules import evaluate_quality_rules
from termwise.llm.repeated_passages import remove_repeated_passages
from termwise.llm.secret_scan import SECRET_FORMATS, find_secrets
from termwise.llm.url_filter import Rule, classify_urls
from termwise.operators.joins import join_dimension

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)
TOKENIZER = "word_bpe_49k.json"

_HOLDOUT_CONDITION = "crc32(string(doc_id)) % 5 = 0"


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document, with a count for each known kind."""
    return _build_span_report(
        find_personal_data(read_table(spark, data_dir, "documents")), SEED_PATTERNS
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secret spans in each document, with a count for each known format."""
    return _build_span_report(
        find_secrets(read_table(spark, data_dir, "documents")), SECRET_FORMATS
    )


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses detected in each document. The base metrics count only verbatim core phrases."""
    is_base = f"m.is_verbatim AND {one_of('m.template', (phrase.name for phrase in CORE_PHRASES))}"
    license_matches = find_licenses(read_table(spark, data_dir, "documents"))
    return license_matches.selectExpr(
        "*", f"filter(matches, m -> {is_base}) AS base"
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "bigint(array_min(base.start)) AS first_word",
        "bigint(array_max(base.start)) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(matches.label)), ',') AS labels",
        "coalesce(array_max(matches.coverage), 0) AS score",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a learned quality score for each document, holding out 20% of the labels for evaluation."""
    train_labels = read_table(spark, data_dir, "labels").where(
        f"NOT ({_HOLDOUT_CONDITION})"
    )
    scored = score_quality(read_table(spark, data_dir, "documents"), train_labels)
    return scored.selectExpr(
        "doc_id",
        f"{_HOLDOUT_CONDITION} AS held_out",
        "score",
        "int(passes) AS predicted",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap with benchmark items, and which items match."""
    overlaps = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlaps.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked.

    The last segment of a page's URL path is its document ID. If that document is labelled, the
    page is a bad training example when the document is low quality or toxic, and a good one otherwise.
    """
    doc_id_expr = r"try_cast(regexp_extract(url, r'^[^?#]*/([0-9]+)(?:/|\.\w+)?(?:[?#]|$)', 1) AS bigint) AS doc_id"
    pages = read_table(spark, data_dir, "pages").selectExpr(
        "page_id", "url", doc_id_expr
    )
    is_bad = F.expr("max(quality = 0 OR toxic = 1) AS is_bad")
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(is_bad)
    return classify_urls(join_dimension(pages, labels, ["doc_id"], "left"), URL_RULES)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text statistics and whether it passes the quality filter."""
    evaluated = evaluate_quality_rules(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", "anomaly_score"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate group."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).groups()


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report the position of each document chunk in the packed training sequences."""
    return build_chunk_report(
        pack_documents(
            read_table(spark, data_dir, "documents"),
            resolve_tokenizer_path(tokenizer_dir),
        )
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words passage deduplication removes from each document, and a hash of the remaining text."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


JOBS = (
    personal_data,
    secrets,
    licenses,
    quality_scores,
    benchmark_contamination,
    url_verdicts,
    quality_verdicts,
    near_duplicate_groups,
    packed_pieces,
    repeated_passages,
)


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer file path in `tokenizer_dir`, falling back to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)


def build_chunk_report(chunks: DataFrame, *extra_cols: str) -> DataFrame:
    """Select each packed chunk's position and token ID checksum, followed by `extra_cols`."""
    return chunks.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_cols,
    )


def _build_span_report(
    detections: DataFrame, known_kinds: Collection[str]
) -> DataFrame:
    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    known_spans = f"filter(spans, s -> {one_of('s.kind', known_kinds)})"
    return detections.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in known_kinds
        ),
        f"sha2({format_spans(known_spans)}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )
