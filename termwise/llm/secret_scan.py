"""Detect secrets with statistical randomness tests, using only Spark's built-in functions.

In addition to matching known secret formats, every long token is treated as a candidate. Its encoding
is inferred as the smallest alphabet that contains all its characters. Uniformity, runs and serial
correlation tests measure how far it deviates from a random string over that alphabet. Tokens that are
significantly closer to random than natural text are reported, with Benjamini-Hochberg control of the
false discovery rate within each length band.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwise.functions.columns import literal
from termwise.llm.corpus import store, select_texts
from termwise.llm.expressions import let, regex_match_spans

DISCOVERED_KIND = "random"

_ASSIGNMENT_PATTERN = r"""(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]++)"""
# Known secret formats, each with its regex and the SQL predicate that a match `m` must satisfy.
SECRET_FORMATS = {
    "assign": (
        _ASSIGNMENT_PATTERN,
        f"length(regexp_extract(m.value, {literal(_ASSIGNMENT_PATTERN)}, 1)) >= 6",
    ),
    "access": ("AKIA[A-Z0-9]{16,}+", "true"),
    "hex": ("[0-9a-f]{24,}+", "true"),
}
# Alphabets, smallest first. Each is split into three character classes that natural text uses unevenly.
ENCODINGS = {
    "hex": (digits[:5], digits[5:], "abcdef"),
    "upper hex": (digits[:5], digits[5:], "ABCDEF"),
    "base32": ("234567", ascii_uppercase[:13], ascii_uppercase[13:]),
    "base36": (digits, ascii_lowercase[:13], ascii_lowercase[13:]),
    "upper base36": (digits, ascii_uppercase[:13], ascii_uppercase[13:]),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": ("+/" + digits, ascii_uppercase, ascii_lowercase),
    "base64url": ("-_" + digits, ascii_uppercase, ascii_lowercase),
}

MIN_TOKEN_LENGTH = 16
_TOKEN_CHAR_PATTERN = "[A-Za-z0-9+/_-]"
_WORD_OR_NUMBER_PATTERN = f"(?:[A-Z]?[a-z]++|[A-Z]++|[0-9]++)(?!{_TOKEN_CHAR_PATTERN})"
_CANDIDATE_PATTERN = f"(?<!{_TOKEN_CHAR_PATTERN})(?={_TOKEN_CHAR_PATTERN}{{{MIN_TOKEN_LENGTH}}})(?!{_WORD_OR_NUMBER_PATTERN}){_TOKEN_CHAR_PATTERN}++"

# P-values are rounded up to a power of `_GRID`, which bounds the size of the table used to compute the thresholds.
_GRID, _GRID_STEPS = 0.95, 1000
_DEGREES_OF_FREEDOM = 5


def find_secrets(
    docs: DataFrame, *, false_discovery_rate: float = 0.05, text_deviation: float = 0.75
) -> DataFrame:
    """Return each row's `doc_id` and secret `spans`, with `kind` and the `start` and `end` in code points.

    `kind` is a key of `SECRET_FORMATS`, or "random" for a token flagged by the randomness tests.
    Spans of different kinds may overlap. Spans are sorted by start, with ties broken by kind order.
    `text_deviation` is the minimum that each character of natural text adds to the combined
    chi-squared statistic, so a long token can give stronger evidence than a short one.

    Null and empty texts have no spans, and long texts are never truncated. Duplicate rows and rows
    with a null id each produce an output row. Tokens are deduplicated before the false discovery rate
    is controlled, and tied tokens are classified the same way. Empty input produces empty output.
    """
    format_span_exprs = (
        f"transform(filter({regex_match_spans('text', pattern)}, m -> {predicate}), m -> {_span_sql(rank, kind)})"
        for rank, (kind, (pattern, predicate)) in enumerate(SECRET_FORMATS.items())
    )
    candidates_sql = f"""transform({regex_match_spans("text", _CANDIDATE_PATTERN)}, m -> named_struct(
        'span', {_span_sql(len(SECRET_FORMATS), DISCOVERED_KIND)},
        'token', xxhash64(m.value),
        'band', length(bin(length(m.value))),
        'evidence', {_significance_sql("m.value", text_deviation)}))"""
    scan_df = select_texts(docs).selectExpr(
        "doc_id",
        f"concat({', '.join(format_span_exprs)}) AS known",
        f"{candidates_sql} AS tested",
    )
    stored_df = store(scan_df, "secrets")

    thresholds = _compute_fdr_thresholds(
        stored_df.selectExpr("inline(tested)"), false_discovery_rate
    )
    is_significant_sql = " OR ".join(
        [
            *(
                f"t.band = {band} AND t.evidence >= {threshold}"
                for band, threshold in thresholds.items()
            ),
            "false",
        ]
    )
    spans_sql = (
        f"sort_array(concat(known, filter(tested, t -> {is_significant_sql}).span))"
    )
    return stored_df.selectExpr(
        "doc_id",
        f"transform({spans_sql}, s -> named_struct('kind', s.kind, 'start', s.start, 'end', s.end)) AS spans",
    )


def randomness_tests_sql(token: str) -> str:
    """Build SQL for a token's inferred `encoding` and test statistics, or null if no encoding matches.

    For random tokens, `classes` is chi-squared with two degrees of freedom, while `symbols` (the
    standardized chi-squared over the whole alphabet), `runs` and `serial` are approximately standard normal.
    """
    encodings_sql = ", ".join(
        f"named_struct('name', '{name}', 'alphabet', '{''.join(classes)}', 'classes', array{classes})"
        for name, classes in ENCODINGS.items()
    )

    def chi_squared_sql(cells: str, token_without_cell: str) -> str:
        term = f"pow(n - length({token_without_cell}), 2) / (n * length(cell) / k)"
        return f"(aggregate({cells}, 0D, (total, cell) -> total + {term}) - n)"

    def adjacent_pair_statistic_sql(term: str) -> str:
        return f"aggregate(sequence(1, n - 1), 0D, (total, i) -> total + {term}) / sqrt(n - 1)"

    symbol_chi_squared = chi_squared_sql(
        "split(encoding.alphabet, '')", f"replace({token}, cell)"
    )
    standardized_rank = (
        "(instr(encoding.alphabet, symbol) - (k + 1) / 2) / sqrt((k * k - 1) / 12)"
    )
    results_sql = let(
        f"""named_struct(
            'encoding', encoding.name,
            'classes', {chi_squared_sql("encoding.classes", f"translate({token}, cell, '')")},
            'symbols', ({symbol_chi_squared} - (k - 1)) / sqrt(2 * (k - 1) * (1 - 1 / n)),
            'runs', {adjacent_pair_statistic_sql("sign(ranks[i - 1] * ranks[i])")},
            'serial', {adjacent_pair_statistic_sql("ranks[i - 1] * ranks[i]")})""",
        n=f"bigint(length({token}))",
        k="length(encoding.alphabet)",
        ranks=f"transform(split({token}, ''), symbol -> {standardized_rank})",
    )
    smallest_encoding_sql = f"get(filter(array({encodings_sql}), e -> translate({token}, e.alphabet, '') = ''), 0)"
    return let(
        f"IF(encoding IS NULL, NULL, {results_sql})", encoding=smallest_encoding_sql
    )


def _significance_sql(token: str, text_deviation: float) -> str:
    """Build SQL for the p-value of natural text looking this random, expressed as an exponent of `_GRID`.

    For natural text the statistic is noncentral chi-squared, and its square root is approximately
    normal with variance 1.
    """
    # The runs and serial statistics have a correlation of 3/4, which the joint term corrects for.
    joint_term = (
        "(pow(b.runs, 2) + pow(b.serial, 2) - 1.5 * b.runs * b.serial) * 16 / 7"
    )
    return let(
        f"IF(b IS NULL, 0, int(least(floor(log_p / ln({_GRID})), {_GRID_STEPS})))",
        b=randomness_tests_sql(token),
        z=f"sqrt(abs(b.classes + pow(b.symbols, 2) + {joint_term}))"
        f" - sqrt({text_deviation}D * length({token}) + {_DEGREES_OF_FREEDOM - 1})",
        # Page's logistic approximation of the normal CDF.
        log_p="-log1p(exp(-1.5976 * z - 0.070566 * pow(z, 3)))",
    )


def _compute_fdr_thresholds(
    candidates_df: DataFrame, false_discovery_rate: float
) -> dict[int, int]:
    """Return the minimum significant `evidence` per band. Bands double in length, so there are fewer than 32."""
    return dict(
        candidates_df.select("token", "band", "evidence")
        .distinct()
        .groupBy("band", "evidence")
        .count()
        .selectExpr(
            "band",
            "evidence",
            "sum(count) OVER (PARTITION BY band ORDER BY evidence DESC) / sum(count) OVER (PARTITION BY band) AS share",
        )
        .where(f"pow({_GRID}, evidence) <= {false_discovery_rate}D * share")
        .groupBy("band")
        .agg(F.min("evidence"))
        .collect()
    )


def _span_sql(rank: int, kind: str) -> str:
    return f"named_struct('start', m.start, 'rank', {rank}, 'end', m.end, 'kind', '{kind}')"
