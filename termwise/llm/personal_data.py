"""PII detection by bootstrapped contextual extraction, using only Spark built-in functions.

Entities with a verifiable format are the seeds. Their surrounding words become context patterns, such
as "call me _". Patterns and the instances they match are then scored from each other iteratively, and
high-confidence patterns are used to discover identifiers that have no known format.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwise.functions.columns import exprs
from termwise.llm.corpus import DOCUMENT_KEY, split_by_key_bitmap, store, select_texts
from termwise.llm.expressions import let, mask_spans, regex_match_spans, running_max_end
from termwise.operators.joins import join_dimension

DISCOVERED_KIND = "identifier"

_DIGITS = "regexp_replace(m.value, '[^0-9]', '')"
_LUHN_SUM = f"""aggregate(
    transform(split(reverse({_DIGITS}), ''), (d, place) -> IF(place % 2 = 0, int(d), 2 * int(d) % 10 + int(d) DIV 5)),
    0L, (total, term) -> total + term)"""

# The regex for each seed kind and the SQL predicate that validates a match `m`. Possessive quantifiers and
# lookbehinds do not affect the matches; they keep matching linear and avoid stack overflows on very long runs.
SEED_PATTERNS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    "ip": (
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "forall(split(m.value, '[.]'), part -> (try_cast(part AS int) <= 255) IS TRUE)",
    ),
    "card": (
        r"[0-9](?:[ -]?[0-9])++",
        f"IF(length({_DIGITS}) BETWEEN 12 AND 19, {_LUHN_SUM} % 10 = 0, false)",
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", f"length({_DIGITS}) BETWEEN 9 AND 15"),
}
# Candidate identifiers: tokens of six or more characters that contain a digit or an at sign.
_CANDIDATE_PATTERN = r"(?<![\w@.+/-])(?=[\w@.+/-]*?[0-9@])[\w@+][\w@.+/-]{4,}\w"
_PATTERNS_BY_KIND = {**SEED_PATTERNS, DISCOVERED_KIND: (_CANDIDATE_PATTERN, "true")}
# Every kind contains one of these characters, so text without any can be skipped.
_PREFILTER_PATTERN = "[0-9@]"
_CONTEXT_CHARS = 48


@dataclass(frozen=True)
class BootstrapOptions:
    """Options that control confidence propagation from the seeds.

    A pattern's confidence is the mean confidence of its distinct instances, smoothed by adding `doubt`
    zero-confidence instances. Seeds have confidence 1. A pattern that reaches `min_confidence` propagates
    its confidence, multiplied by `decay`, to its non-seed instances. This repeats up to `iterations` times.
    """

    iterations: int = 3
    min_confidence: float = 0.7
    doubt: float = 2.0
    decay: float = 0.95


def find_personal_data(
    docs: DataFrame, bootstrap: BootstrapOptions = BootstrapOptions()
) -> DataFrame:
    """Return each row's `doc_id` and PII `spans`, each with a `kind` and `start` and `end` code point offsets.

    The kind is a key of `SEED_PATTERNS`, or "identifier" for a discovered value, which is reported
    wherever it occurs in the corpus. Spans are sorted by start, with ties broken by kind order.

    Null or empty text has no spans, and long text is never truncated. Duplicate rows and rows with a null
    ID each get their own result. Duplicates do not affect confidence. Empty input returns an empty result.
    """
    scanned = _scan(docs)
    spans = _all_spans_sql("filter(mentions, m -> m.is_seed).span")
    return scanned.join(
        _discover_spans(scanned, bootstrap), "document", "left"
    ).selectExpr(
        "document.doc_id",
        f"transform({spans}, s -> named_struct('kind', s.kind, 'start', s.start, 'end', s.end)) AS spans",
    )


def redact_personal_data(
    docs: DataFrame, bootstrap: BootstrapOptions = BootstrapOptions()
) -> DataFrame:
    """Replace each PII span in `text` with its kind, e.g. `[EMAIL]`, preserving all rows, columns and nulls.

    Seed spans are recomputed without a shuffle. Only the few documents with discovered spans need a join.
    """
    discovered_spans = store(_discover_spans(_scan(docs), bootstrap), "discoveries")
    keyed_docs = docs.selectExpr(f"{DOCUMENT_KEY} AS document", "struct(*) AS doc")
    candidate_docs, other_docs = split_by_key_bitmap(
        keyed_docs, discovered_spans, "document"
    )
    joined = candidate_docs.join(discovered_spans, "document", "left").unionByName(
        other_docs, allowMissingColumns=True
    )
    seed_spans = f"concat({', '.join(_valid_matches_sql('doc.text', kind, _span_sql(kind)) for kind in SEED_PATTERNS)})"
    masked_text = let(
        f"IF(size(spans) = 0, doc.text, {mask_spans('doc.text', 'spans')})",
        spans=_all_spans_sql(seed_spans),
    )
    redacted = F.expr(
        f"IF(doc.text RLIKE '{_PREFILTER_PATTERN}', {masked_text}, doc.text)"
    )
    return joined.select(F.col("doc").withField("text", redacted).alias("doc")).select(
        "doc.*"
    )


def learn_patterns(
    docs: DataFrame, bootstrap: BootstrapOptions = BootstrapOptions()
) -> DataFrame:
    """Return each context `pattern` that `find_personal_data` learns, with its `confidence`, for manual review."""
    patterns, _ = _bootstrap_patterns(
        _scan(docs).selectExpr("inline(mentions)"), bootstrap
    )
    return patterns


def _scan(docs: DataFrame) -> DataFrame:
    return store(
        select_texts(docs).selectExpr(
            f"{DOCUMENT_KEY} AS document", f"{_mentions_sql()} AS mentions"
        ),
        "mentions",
    )


def _discover_spans(scanned: DataFrame, bootstrap: BootstrapOptions) -> DataFrame:
    """Return the `discovered` spans for each `document` that has at least one."""
    mentions = scanned.selectExpr("document", "inline(mentions)")
    _, trusted_instances = _bootstrap_patterns(mentions, bootstrap)
    matched_mentions = join_dimension(
        mentions.where("NOT is_seed"), trusted_instances, ["instance"], "left_semi"
    )
    return matched_mentions.groupBy("document").agg(
        F.expr("collect_set(span) AS discovered")
    )


def _bootstrap_patterns(
    mentions: DataFrame, options: BootstrapOptions
) -> tuple[DataFrame, DataFrame]:
    """Return the reliable patterns and the non-seed instances they match, each with a `confidence`."""
    edges = mentions.selectExpr("explode(patterns) AS pattern", "instance", "is_seed")
    graph = store(
        edges.groupBy("pattern", "instance").agg(F.expr("max(is_seed) AS is_seed")),
        "graph",
    )
    non_seed_edges = graph.where("NOT is_seed")
    counts = graph.groupBy("pattern").agg(
        *exprs("count_if(is_seed) AS seeds", "count(*) AS instances")
    )
    counts = counts.selectExpr("*", f"instances + {options.doubt}D AS weight")
    # Prune patterns with too few instances to reach `min_confidence` even if every instance is trusted.
    patterns = store(
        counts.where(f"instances / weight >= {options.min_confidence}D"), "patterns"
    )

    reliable_patterns, trusted_instances = (
        graph.selectExpr(node_col, "0D AS confidence").limit(0)
        for node_col in ("pattern", "instance")
    )
    for _ in range(options.iterations):
        confidence_sums = (
            join_dimension(non_seed_edges, trusted_instances, ["instance"])
            .groupBy("pattern")
            .agg(F.expr("sum(confidence) AS learned"))
        )
        scored = patterns.join(confidence_sums, "pattern", "left").selectExpr(
            "pattern", "round((seeds + coalesce(learned, 0)) / weight, 9) AS confidence"
        )
        reliable_patterns = store(
            scored.where(f"confidence >= {options.min_confidence}D"), "reliable"
        )
        by_instance = join_dimension(
            non_seed_edges, reliable_patterns, ["pattern"]
        ).groupBy("instance")
        trusted_instances = store(
            by_instance.agg(F.expr(f"max(confidence) * {options.decay} AS confidence")),
            "trusted",
        )
        if trusted_instances.isEmpty():
            break
    return reliable_patterns, trusted_instances


def _mentions_sql() -> str:
    """Build SQL for the seeds in `text` and the candidates they do not cover. Values are stored only as hashes."""
    patterns = let(
        """array_compact(array(
            concat(get(lead, 0), ' _'),
            concat(get(lead, 1), ' ', get(lead, 0), ' _'),
            concat(get(lead, 0), ' _ ', get(trail, 0))))""",
        lead=rf"reverse(regexp_extract_all(lower(substr(m.before, -{_CONTEXT_CHARS})), r'\p{{L}}+', 0))",
        trail=rf"regexp_extract_all(lower(substr(m.after, 1, {_CONTEXT_CHARS})), r'\p{{L}}+', 0)",
    )
    mention_fields = f"'instance', xxhash64(m.value), 'patterns', {patterns}"
    mentions_by_kind = (
        _valid_matches_sql(
            "text",
            kind,
            f"named_struct('span', {_span_sql(kind)}, 'is_seed', {kind in SEED_PATTERNS}, {mention_fields})",
        )
        for kind in _PATTERNS_BY_KIND
    )
    filtered_mentions = let(
        "filter(sorted, (m, i) -> m.is_seed OR m.span.end > done[i])",
        sorted=f"sort_array(concat({', '.join(mentions_by_kind)}))",
        done=running_max_end("sorted.span"),
    )
    return f"IF(text RLIKE '{_PREFILTER_PATTERN}', {filtered_mentions}, array())"


def _valid_matches_sql(text: str, kind: str, projection: str) -> str:
    """Build SQL that finds the valid matches of `kind` in `text` and applies `projection` to each match `m`."""
    pattern, is_valid = _PATTERNS_BY_KIND[kind]
    return f"transform(filter({regex_match_spans(text, pattern)}, m -> {is_valid}), m -> {projection})"


def _span_sql(kind: str) -> str:
    return f"named_struct('start', m.start, 'rank', {list(_PATTERNS_BY_KIND).index(kind)}, 'end', m.end, 'kind', '{kind}')"


def _all_spans_sql(seed_spans: str) -> str:
    return f"sort_array(concat({seed_spans}, coalesce(discovered, array())))"
