"""Calendar period helpers for exploding spans by month and filling missing months, weeks or days in reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import Literal

from pyspark.sql import DataFrame

PeriodUnit = Literal["month", "week", "day"]

_PERIOD_DIFF_SQL = {
    "month": "(year({later}) - year({earlier})) * 12 + month({later}) - month({earlier})",
    "week": "int(datediff({later}, {earlier}) DIV 7)",
    "day": "datediff({later}, {earlier})",
}
_PERIOD_ADD_SQL = {
    "month": "add_months(month, _steps)",
    "week": "date_add(week, 7 * _steps)",
    "day": "date_add(day, _steps)",
}


def period_diff_sql(unit: PeriodUnit, earlier: str, later: str) -> str:
    """Return SQL for the number of periods from the one starting on `earlier` to the one containing `later`."""
    return _PERIOD_DIFF_SQL[unit].format(earlier=earlier, later=later)


def explode_months(spans: DataFrame, end_date: date | None = None) -> DataFrame:
    """Return one row per `month` (as its first day) that a span overlaps, up to the month containing `end_date`."""
    last_date_sql = f"least(last_date, DATE '{end_date}')" if end_date else "last_date"
    with_offsets = spans.selectExpr(
        "*",
        f"explode(sequence(0, {period_diff_sql('month', 'first_date', last_date_sql)})) AS _steps",
    )
    return with_offsets.selectExpr(
        "* EXCEPT (_steps)", "add_months(trunc(first_date, 'month'), _steps) AS month"
    )


def fill_missing_periods(
    totals: DataFrame, unit: PeriodUnit, end_date: date, keys: Sequence[str] = ()
) -> DataFrame:
    """Add zero-filled rows so that each key has every period from its first through the one containing `end_date`.

    `totals` has one row per key and period, with the period's start date in the column named by `unit`.
    """
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    periods_to_next = period_diff_sql(unit, unit, "_next")
    periods_to_end = period_diff_sql(unit, unit, f"DATE '{end_date}'")
    measures = [name for name in totals.columns if name not in (*keys, unit)]
    return (
        totals.selectExpr(
            "*", f"lead({unit}) OVER ({partition_clause} ORDER BY {unit}) AS _next"
        )
        .selectExpr(
            "*",
            f"explode(sequence(0, coalesce({periods_to_next} - 1, {periods_to_end}))) AS _steps",
        )
        .selectExpr(
            *keys,
            f"{_PERIOD_ADD_SQL[unit]} AS {unit}",
            *(f"IF(_steps = 0, {name}, 0) AS {name}" for name in measures),
        )
    )
