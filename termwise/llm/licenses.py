"""License detection by n-gram diagonal voting, using only Spark built-in functions.

Each word n-gram in a document is joined to its occurrences in the templates. Each match votes for
a diagonal: its document position minus its template position. A verbatim copy puts all its votes
on one diagonal, and each inserted or deleted word shifts the remaining votes to an adjacent one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwise.functions.columns import exprs, literal
from termwise.llm.corpus import DOCUMENT_KEY, select_texts
from termwise.llm.expressions import lower_ascii
from termwise.llm.license_templates import TEMPLATES, LicenseTemplate

# Templates are broadcast, so their total size is capped. The limit fits several hundred full licenses.
MAX_TEMPLATE_CHARS = 4_000_000
# Maximum length of a verified span, as a multiple of its template's length.
_MAX_SPAN_RATIO = 1.5
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    *,
    gram_words: int = 3,
    max_shift: int = 4,
    min_coverage: float = 0.7,
) -> DataFrame:
    """Return each document's `doc_id`, `n_words` and template `matches`, with matches sorted by position.

    Words are runs of ASCII alphanumeric and non-ASCII characters; matching ignores ASCII case.
    Diagonals up to `max_shift` apart are merged, and a span is verified if it contains at least
    `min_coverage` of the template's n-grams. Each match has `start` and exclusive `end` word offsets,
    `template`, `label`, `coverage` and `is_verbatim`. Verbatim occurrences are reported separately,
    even when they overlap. Templates shorter than `gram_words` words never match.

    Null or empty text has no words, and long text is never truncated. Rows with the same ID and text
    are deduplicated; a null ID is treated like any other value. Empty input returns an empty result.
    """
    if not 0 < sum(len(template.text) for template in templates) <= MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"templates must have 1 to {MAX_TEMPLATE_CHARS} characters in all"
        )
    values = ", ".join(
        f"({', '.join(map(literal, template))})" for template in templates
    )
    templates_df = docs.sparkSession.sql(
        f"SELECT * FROM VALUES {values} AS templates(name, label, text)"
    )
    template_ngrams = (
        _explode_ngrams(templates_df, "struct(name, label)", gram_words)
        .where("gram IS NOT NULL")
        .selectExpr(
            "struct(source.name, source.label, n_words) AS template",
            "position AS place",
            "gram AS expected",
        )
    )
    # Compare the n-grams too, to rule out hash collisions. Keep each document's first row so unmatched ones are reported.
    join_condition = F.expr("xxhash64(gram) = xxhash64(expected) AND gram = expected")
    votes = (
        _explode_ngrams(select_texts(docs), DOCUMENT_KEY, gram_words)
        .join(F.broadcast(template_ngrams), join_condition, "left")
        .where("template IS NOT NULL OR coalesce(position, 0) = 0")
    )
    diagonals = votes.groupBy(
        "source", "n_words", "template", F.expr("position - place AS diagonal")
    ).agg(
        *exprs(
            "collect_set(place) AS places",
            "min(position) AS start",
            f"max(position) + {gram_words} AS end",
        )
    )
    spans = _merge_diagonals(
        diagonals, f"(template.n_words - {gram_words - 1})", max_shift
    )
    is_verified = f"coverage >= {min_coverage}D AND end - start <= {_MAX_SPAN_RATIO} * template.n_words"
    match_struct = "struct(start, end, template.name AS template, template.label, coverage, is_verbatim)"
    return (
        spans.groupBy("source", "n_words")
        .agg(
            F.expr(
                f"sort_array(collect_list(IF({is_verified}, {match_struct}, NULL))) AS matches"
            )
        )
        .selectExpr("source.doc_id", "bigint(n_words) AS n_words", "matches")
    )


def _explode_ngrams(texts: DataFrame, source_expr: str, ngram_size: int) -> DataFrame:
    """Return the `gram` starting at each word `position`, or null if too few words remain. Empty text yields one row."""
    ngram_expr = (
        "concat("
        + ", ' ', ".join(
            ["word", *(f"get(words, i + {offset})" for offset in range(1, ngram_size))]
        )
        + ")"
    )
    return (
        texts.selectExpr(
            f"{source_expr} AS source",
            f"regexp_extract_all({lower_ascii('text')}, r'{_WORD_PATTERN}', 0) AS words",
        )
        .selectExpr(
            "source",
            "size(words) AS n_words",
            f"transform(words, (word, i) -> {ngram_expr}) AS grams",
        )
        .selectExpr("source", "n_words", "posexplode_outer(grams) AS (position, gram)")
    )


def _merge_diagonals(
    diagonals: DataFrame, ngram_count_expr: str, max_shift: int
) -> DataFrame:
    """Merge nearby diagonals into spans. A diagonal containing all of a template's n-grams is never merged."""
    window_spec = "OVER (PARTITION BY source, template ORDER BY diagonal)"
    is_within_shift = f"diagonal - lag(diagonal) {window_spec} <= {max_shift}"
    continues_span = (
        f"{is_within_shift} AND NOT (is_verbatim OR lag(is_verbatim) {window_spec})"
    )
    return (
        diagonals.repartition("source")
        .selectExpr("*", f"size(places) = {ngram_count_expr} AS is_verbatim")
        .selectExpr("*", f"({continues_span}) IS NOT TRUE AS opens")
        .selectExpr("*", f"count_if(opens) {window_spec} AS span")
        .groupBy("source", "n_words", "template", "span", "is_verbatim")
        .agg(
            *exprs(
                "min(start) AS start",
                "max(end) AS end",
                f"size(array_distinct(flatten(collect_list(places)))) / {ngram_count_expr} AS coverage",
            )
        )
    )
