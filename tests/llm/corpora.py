"""Builders for small test corpora. All text, addresses, numbers and credentials are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.builders import make_df, table

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string",
}
# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = (
    "document",
    "doc",
    "spans",
    "shard",
    "n_words",
    "statistics",
    "copy",
    "text_hash",
    "host",
    "found",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "a\x00b \x1c c\u00a0d \u2028 e\u0085f",
    "\ufeffÉté İstanbul ΟΔΟΣ 𝔘 😀 e\u0301 \u0301 x@y.zz",
    "it's <|endoftext|> a<|startoftext|>b 'S",
    "line\nline\n \n \nline\r\nline \nline",
    "echo " * 90,
    "x" * 3_000 + "1 " + "x" * 3_000 + "2",
    "😀 a@b.c_d@e.f a@b@c.d a@b. 1.2.3.4.5.6.7.8 256.1.1.1.1 0000000000001.02.3.255 99999999999.1.1.1",
    "4111 1111-1111 1111, 4111111111111112, 4111  1111 1111 1111, +1 (202) 555-0100) +000000000000 +12345678 +1+2",
    'TOKEN = "abcdef" token: token: abcdefg api_key\':x/y+z=. ApiKey=12345 ſecret=abcdefg passwd='
    + "ab" * 12,
    "AKIA"
    + "A" * 15
    + " xAKIAAKIA"
    + "B" * 12
    + " "
    + "f" * 23
    + " é"
    + "0" * 24
    + "G",
    "cc by nc CC-BY-NC cc by cc by nc; Under_the\nMIT license. apache license, version 2.0",
    "cc by ncé under the mıt license",
]

_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ne",
    "su",
    "ra",
    "tö",
    "ven",
    "dis",
    "por",
    "é",
    "an",
    "ul",
)


def prose(seed: int, words: int) -> str:
    """Generate synthetic sentences, deterministic for a given seed."""
    rng = Random(seed)
    random_words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    )
    return "".join(
        word + rng.choices((" ", ", ", ". ", ".\n"), (30, 2, 2, 1))[0]
        for word in random_words
    ).strip()


def mutate_text(text: str, n_edits: int, seed: int) -> str:
    """Replace `n_edits` randomly chosen words in the text."""
    words, rng = text.split(), Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def junk(seed: int, words: int) -> str:
    """Generate low-quality text: all caps, symbol-heavy, or pipe-delimited like a navigation menu."""
    parts = prose(seed, words).split()
    return ("!! ".join(parts).upper(), "### ".join(parts), " | ".join(parts))[seed % 3]


def make_labelled_texts(count: int) -> tuple[dict[int, str], dict[int, int]]:
    """Return texts and their quality labels, both keyed by document id. Every eighth text is junk."""
    quality = {doc_id: int(doc_id % 8 != 0) for doc_id in range(count)}
    return {
        doc_id: (junk, prose)[label](doc_id, 60 + doc_id % 200)
        for doc_id, label in quality.items()
    }, quality


def make_documents(
    spark: SparkSession, texts: Mapping[int, str | None] | Iterable[tuple]
) -> DataFrame:
    """Build a documents DataFrame from an id-to-text mapping or from (doc_id, text) rows."""
    return make_df(
        spark,
        TABLE_SCHEMAS["documents"],
        texts.items() if isinstance(texts, Mapping) else texts,
    )


def write_corpus(data_dir: Path, **records: Iterable[tuple]) -> str:
    """Write Parquet tables with `CONFLICTING_COLUMNS` appended and return the directory. Omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        arrow_table = table(schema, records.get(name, []))
        for column in CONFLICTING_COLUMNS:
            arrow_table = arrow_table.append_column(
                column, pa.repeat("extra", arrow_table.num_rows)
            )
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def collect_by_id(df: DataFrame, *columns: str) -> dict[int, tuple]:
    """Collect the given columns into a dict keyed by the DataFrame's first column, which must be unique."""
    rows = df.selectExpr(df.columns[0], *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row[1:]) for row in rows}
