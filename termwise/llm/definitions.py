"""Unoptimized DuckDB SQL reference implementations that define the expected output of some corpus jobs."""

from termwise.llm.expressions import lower_ascii

_NON_BLANK_PATTERN = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words_sql(table: str, id_col: str, text_expr: str, pattern: str) -> str:
    """Build a query with one row per `word`, including its position (`place`) and the text's `id` and `n_words`."""
    return f"""
    SELECT id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT {id_col} AS id, regexp_extract_all({text_expr}, '{pattern}') AS words FROM {table})"""


def _ngrams_sql(words_table: str, size: str) -> str:
    """Build a query with one row per n-gram (`phrase`) of `size` words, with its text `id` and start position (`place`)."""
    return f"""
    SELECT id, place, {size} AS size,
           string_agg(word, ' ') OVER (
               PARTITION BY id, {size} ORDER BY place ROWS BETWEEN CURRENT ROW AND {size} - 1 FOLLOWING) AS phrase
    FROM {words_table}
    QUALIFY place + {size} - 1 <= n_words"""


BENCHMARK_CONTAMINATION = f"""
WITH words AS ({_words_sql("documents", "doc_id", lower_ascii("text"), _ALPHANUMERIC_PATTERN)}),
item_words AS ({_words_sql("benchmark", "item_id", lower_ascii("text"), _ALPHANUMERIC_PATTERN)}),
wanted AS ({_ngrams_sql("item_words", "least(n_words, 10)")}),
offered AS ({_ngrams_sql("words, (SELECT DISTINCT size AS width FROM wanted)", "width")}),
hits AS (
    SELECT offered.id, wanted.id AS item_id, unnest(range(offered.place, offered.place + offered.size)) AS place
    FROM offered JOIN wanted USING (phrase)
)
SELECT doc_id,
       (SELECT count(*) FROM words WHERE id = doc_id) AS n_words,
       count(DISTINCT place) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id::varchar, ',' ORDER BY item_id::varchar), '')) AS items_sha256,
       count(place) > 0 AS contaminated
FROM documents LEFT JOIN hits ON id = doc_id
GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE words AS ({_words_sql("documents", "doc_id", lower_ascii("text"), _NON_BLANK_PATTERN)}),
shingles AS (SELECT DISTINCT id, phrase FROM ({_ngrams_sql("words", "least(n_words, 5)")})),
sized AS (SELECT *, count(*) OVER (PARTITION BY id) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT a.id AS a, b.id AS b
    FROM sized AS a JOIN sized AS b USING (phrase)
    GROUP BY a.id, b.id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reachable AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, b FROM reachable JOIN links ON a = other
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE id = doc_id) AS n_shingles, min(other) AS component_id
FROM reachable
GROUP BY doc_id
"""

REPEATED_PASSAGES = f"""
WITH words AS ({_words_sql("documents", "doc_id", "text", _NON_BLANK_PATTERN)}),
repeated AS (SELECT * FROM ({_ngrams_sql("words", "35")}) QUALIFY count(*) OVER (PARTITION BY phrase) > 1),
removed AS (SELECT DISTINCT id, unnest(range(place, place + 35)) AS place, true AS goes FROM repeated)
SELECT doc_id, count(word) AS n_words, count(goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (WHERE goes IS NULL), '')) AS kept_sha256
FROM documents LEFT JOIN (words LEFT JOIN removed USING (id, place)) ON id = doc_id
GROUP BY doc_id
"""

MATCHED_URL_RULES = f"""
WITH rules(domain, prefix) AS (
    VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'), ('com', '/fr/'), ('com', '/de/')
), parsed AS (
    SELECT page_id,
           {lower_ascii("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
FROM parsed LEFT JOIN rules ON (host = domain OR ends_with(host, '.' || domain)) AND starts_with(path, prefix)
GROUP BY ALL
"""
