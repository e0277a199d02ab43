"""Helpers for building Column objects and SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str
Constant = str | bool | int | date | datetime | None


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def exprs(*expressions: str) -> list[Column]:
    """Parse SQL expressions into Columns, like `selectExpr`, for use in `agg` and mixed selects."""
    return [F.expr(expression) for expression in expressions]


def one_of(column_name: str, values: Iterable[Constant]) -> str:
    """Build a SQL `IN` predicate for the given constants, or `false` if there are none."""
    in_list = ", ".join(map(literal, values))
    return f"{column_name} IN ({in_list})" if in_list else "false"


def flag(condition: Column | str) -> Column:
    """Return 1 where the condition (a Column or SQL string) is true, and 0 where it is false or null."""
    return F.when(
        F.expr(condition) if isinstance(condition, str) else condition, 1
    ).otherwise(0)


def literal(value: Constant) -> str:
    """Format a constant as a SQL literal. Datetimes must be timezone-aware."""
    if value is None:
        return "NULL"
    if isinstance(value, datetime):
        return f"TIMESTAMP '{value.isoformat()}'"
    if isinstance(value, date):
        return f"DATE '{value}'"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)
