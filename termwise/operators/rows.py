"""DataFrame helpers for deduplication, unions and schema conformance."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from termwise.functions.columns import exprs


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    over_all_rows: Mapping[str, str] | None = None,
) -> DataFrame:
    """Keep the row with the greatest `order` columns for each key, with nulls ranking lowest.

    The remaining columns break ties, so the result never depends on row order. Using an aggregate
    allows partial aggregation before the shuffle, so a hot key sends only one row from each task.

    `over_all_rows` maps columns to the functions that aggregate them over all of the key's rows instead.
    """
    agg_functions = dict(over_all_rows or {})
    sort_columns = [
        *order,
        *(name for name in df.columns if name not in (*keys, *order, *agg_functions)),
    ]
    agg_exprs = [
        f"{function}({name}) AS {name}" for name, function in agg_functions.items()
    ]
    deduplicated = df.groupBy(*keys).agg(
        *exprs(f"max(struct({', '.join(sort_columns)})) AS _best", *agg_exprs)
    )
    return deduplicated.selectExpr(
        *(f"_best.{name}" if name in sort_columns else name for name in df.columns)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def conform_to_schema(
    df: DataFrame, schema: StructType, *, fill_missing: bool = False
) -> DataFrame:
    """Select exactly the columns in `schema` and cast them to its types.

    A missing column raises an error, or is filled with nulls if `fill_missing` is set.
    """
    missing_columns = set(schema.names) - set(df.columns) if fill_missing else set()
    casts = []
    for field in schema:
        value = "NULL" if field.name in missing_columns else f"`{field.name}`"
        casts.append(
            f"CAST({value} AS {field.dataType.simpleString()}) AS `{field.name}`"
        )
    return df.selectExpr(*casts)
