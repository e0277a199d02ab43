"""Load manually maintained CSV seed files."""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from termwise.operators.rows import union_by_name
from termwise.session import run_concurrently
from termwise.sources.feeds import SCHEMAS
from termwise.sources.journal import HadoopFolder
from termwise.sources.warehouse import Warehouse

SEEDS = ("raw_customers", "raw_channel_spend", "raw_subscription_events")

_HEADER_BYTES = 16 << 10
_GLOB_CHAR_PATTERN = re.compile(r"[*?{}\[\]\\]")


def read_seed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV file, or a directory of CSV files, in spreadsheet export format.

    Files are UTF-8 with a header and an optional byte-order mark. Quotes are escaped by doubling,
    and quoted fields may span lines. Only empty fields are null, since 'NA' is a valid country code.
    Timestamps without an offset are parsed as UTC. A header or value that does not match the schema
    raises an error instead of becoming null. Both LF and CRLF line endings are supported, and line
    breaks inside quoted fields are preserved.
    """

    def read_csv(paths: str | list[str], line_sep: str | None = None) -> DataFrame:
        return spark.read.options(timeZone="UTC", mode="FAILFAST").csv(
            paths,
            schema,
            header=True,
            enforceSchema=False,
            multiLine=True,
            escape='"',
            lineSep=line_sep,
        )

    # Set the separator explicitly: Spark's CRLF auto-detection also normalizes line breaks inside quotes.
    paths_by_line_sep: dict[str | None, list[str]] = {}
    for file_path in map(unquote, read_csv(path).inputFiles()):
        line_sep = "\r\n" if _has_crlf_header(spark, file_path) else None
        paths_by_line_sep.setdefault(line_sep, []).append(
            _GLOB_CHAR_PATTERN.sub(r"\\\g<0>", file_path)
        )
    return (
        union_by_name(
            read_csv(paths, line_sep) for line_sep, paths in paths_by_line_sep.items()
        )
        if paths_by_line_sep
        else read_csv(path)
    )


def load_seeds(csv_dir: str, warehouse: Warehouse) -> DataFrame:
    """Load each `<csv_dir>/<seed>.csv` into a typed table of the same name, overwriting any previous load.

    Returns the union of the loaded tables, with a `seed_name` column identifying each row's source.
    """

    def load_seed(name: str) -> DataFrame:
        seed_df = warehouse.store(
            name, read_seed(warehouse.spark, f"{csv_dir}/{name}.csv", SCHEMAS[name])
        )
        return seed_df.selectExpr(f"'{name}' AS seed_name", "*")

    return union_by_name(run_concurrently(warehouse.spark, load_seed, SEEDS))


def _has_crlf_header(spark: SparkSession, file_path: str) -> bool:
    directory, file_name = file_path.rsplit("/", 1)
    return (
        re.match(
            rb"[^\r\n]*\r\n",
            HadoopFolder(spark, directory).head(file_name, _HEADER_BYTES),
        )
        is not None
    )
