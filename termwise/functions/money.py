"""Exact decimal arithmetic on monetary amounts.

Amounts are decimal(38,9), which is Spark's maximum precision. When a difference or product would
exceed that precision, Spark reduces the scale and rounds the result. These functions drop integer
digits instead, which no realistic amount uses, so all nine decimal places stay exact.
"""

from __future__ import annotations

from pyspark.sql import Column

from termwise.functions.columns import ColumnOrName, column

MONEY = "decimal(38,9)"


def subtract_money(amount: ColumnOrName, other: ColumnOrName) -> Column:
    """Subtract `other` from `amount` without losing scale."""
    return column(amount).cast("decimal(37,9)") - column(other).cast("decimal(37,9)")


def multiply_by_days(amount: ColumnOrName, days: ColumnOrName) -> Column:
    """Multiply an amount by a number of days, which must be less than 100."""
    return column(amount).cast("decimal(35,9)") * column(days).cast("decimal(2,0)")
