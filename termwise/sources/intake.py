"""Validate incoming data against its declared schema and cast it to that schema.

Columns are matched by name, regardless of case and order, and extra columns are ignored. Timestamps without
a time zone are read as UTC, regardless of the session time zone. Money is rounded to the declared scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import FractionalType, IntegralType, StructField, StructType

from termwise.functions.dates import utc_date_sql

_TIMEZONE_PATTERN = r":[0-9.]+\s*[-+A-Za-z]"


def build_cast_expressions(
    source_schema: StructType, target_schema: StructType
) -> list[str]:
    """Return a SQL expression per target column. Missing columns raise immediately; invalid values raise when read."""
    if missing := _find_missing_columns(source_schema, target_schema):
        raise ValueError(f"the delivery lacks the columns {', '.join(missing)}")
    return [
        f"{_cast_sql(source, target, 'CAST')} AS {target.name}"
        for source, target in _match_fields(source_schema, target_schema)
    ]


def find_invalid_columns(df: DataFrame, target_schema: StructType) -> list[str]:
    """Return the sorted names of target columns that are missing or contain a value that cannot be cast.

    Only columns whose type differs from the target are read, in a single scan.
    """
    failure_exprs = [
        f"bool_or({_cast_fails_sql(source, target)}) AS {target.name}"
        for source, target in _match_fields(df.schema, target_schema)
        if source.dataType != target.dataType
    ]
    cast_failures = (
        df.selectExpr(*failure_exprs).first().asDict() if failure_exprs else {}
    )
    return sorted(
        [
            *_find_missing_columns(df.schema, target_schema),
            *(name for name, failed in cast_failures.items() if failed),
        ]
    )


def _match_fields(
    source_schema: StructType, target_schema: StructType
) -> list[tuple[StructField, StructField]]:
    source_fields = {source.name.lower(): source for source in source_schema}
    return [
        (source_fields[target.name], target)
        for target in target_schema
        if target.name in source_fields
    ]


def _find_missing_columns(
    source_schema: StructType, target_schema: StructType
) -> list[str]:
    return sorted(
        set(target_schema.names) - {name.lower() for name in source_schema.names}
    )


def _cast_fails_sql(source: StructField, target: StructField) -> str:
    column = f"`{source.name}`"
    cast_expr = _cast_sql(source, target, "TRY_CAST")
    if isinstance(source.dataType, FractionalType) and isinstance(
        target.dataType, IntegralType
    ):
        return f"NOT ({cast_expr} <=> {column})"
    return f"{column} IS NOT NULL AND {cast_expr} IS NULL"


def _cast_sql(source: StructField, target: StructField, cast_func: str) -> str:
    column = f"`{source.name}`"
    source_type = source.dataType.simpleString()
    target_type = target.dataType.simpleString()
    if source_type == target_type:
        return column
    if source_type == "timestamp" and target_type == "date":
        return utc_date_sql(column)
    if source_type == "timestamp_ntz" and target_type == "timestamp":
        return _ntz_to_utc_sql(column)
    if isinstance(source.dataType, FractionalType) and isinstance(
        target.dataType, IntegralType
    ):
        return f"{cast_func}({column} AS {target_type})"
    # Cast via string so that no pair of types fails analysis and numbers are not read as epoch timestamps.
    string_expr = f"string({column})"
    if target_type != "timestamp":
        return f"{cast_func}({string_expr} AS {target_type})"
    utc_expr = _ntz_to_utc_sql(f"{cast_func}({string_expr} AS timestamp_ntz)")
    return f"IF({string_expr} RLIKE r'{_TIMEZONE_PATTERN}', {cast_func}({string_expr} AS timestamp), {utc_expr})"


def _ntz_to_utc_sql(ntz_expr: str) -> str:
    return f"timestamp_micros(timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', {ntz_expr}))"
