"""Data quality checks: define rules for a table, select the failing rows and count failures."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwise.functions.columns import exprs, one_of
from termwise.operators.rows import union_by_name
from termwise.operators.spans import find_duplicate_days


@dataclass(frozen=True)
class Check:
    """A data quality rule for one or more columns of a table.

    Attributes:
        suspect: SQL predicate that selects the rows that may fail the check.
        failure: How failures are counted among those rows: one per row ("row"), per distinct value
            of the columns ("value"), or per duplicated value of the columns ("repeat").
    """

    name: str
    columns: tuple[str, ...]
    suspect: str
    failure: Literal["row", "value", "repeat"]

    def failing(self, df: DataFrame) -> DataFrame:
        """Return one row per failure: the failing row, or the failing value with its row count in `records`."""
        candidates = df.where(self.suspect)
        if self.failure == "row":
            return candidates
        *keys, last_column = self.columns
        if (
            self.failure == "repeat"
            and keys
            and last_column == "date"
            and ("date", "date") in df.dtypes
        ):
            return find_duplicate_days(candidates, keys)
        value_counts = candidates.groupBy(*self.columns).agg(
            F.expr("count(*) AS records")
        )
        return (
            value_counts.where("records > 1")
            if self.failure == "repeat"
            else value_counts
        )


def not_null(column: str) -> Check:
    """Check that the column has no nulls. Empty strings pass."""
    return Check("not_null", (column,), f"{column} IS NULL", "row")


def non_negative(column: str) -> Check:
    """Check that the column has no negative values. Nulls pass."""
    return Check("non_negative", (column,), f"{column} < 0", "row")


def in_range(column: str, min_value: float, max_value: float) -> Check:
    """Check that every value is within an inclusive range. Nulls pass."""
    return Check(
        "in_range",
        (column,),
        f"{column} NOT BETWEEN {min_value} AND {max_value}",
        "row",
    )


def invariant(column: str, condition: str, name: str = "invariant") -> Check:
    """Check that a SQL condition on the column holds for every row. A null result passes."""
    return Check(name, (column,), f"NOT ({condition})", "row")


def accepted_values(column: str, values: Iterable[str | bool]) -> Check:
    """Check that every value exactly matches one of `values`. Nulls pass."""
    return Check("accepted_values", (column,), f"NOT {one_of(column, values)}", "value")


def unique(column: str) -> Check:
    """Check that the column has no duplicate values. Nulls pass."""
    return Check("unique", (column,), f"{column} IS NOT NULL", "repeat")


def unique_combination(*columns: str, name: str = "unique_combination") -> Check:
    """Check that the columns form a unique key, treating nulls as equal."""
    return Check(name, columns, "true", "repeat")


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with its `failures` and `status`, and the table's `row_count`.

    All row and value checks share a single scan of the table. Each unique key requires an
    additional scan.
    """
    group_exprs = []
    agg_exprs = ["count(*) AS row_count"]
    result_exprs = []
    indexes_by_unique_key: dict[tuple, list[int]] = {}
    for index, check in enumerate(checks):
        failures = f"coalesce(sum(failed_{index}), 0)"
        if check.failure == "row":
            agg_exprs.append(f"count_if({check.suspect}) AS failed_{index}")
        elif check.failure == "value":
            group_exprs.append(
                f"IF({check.suspect}, {check.columns[0]}, NULL) AS value_{index}"
            )
            failures = f"count(DISTINCT value_{index})"
        else:
            indexes_by_unique_key.setdefault((check.columns, check.suspect), []).append(
                index
            )
        columns = ",".join(check.columns)
        result_exprs.append(
            f"struct('{check.name}' AS check_name, '{columns}' AS column_name, {failures} AS failures)"
        )

    # Group by the invalid values only, so all valid rows collapse into a single group.
    findings = [df.groupBy(*exprs(*group_exprs)).agg(*exprs(*agg_exprs))]
    for indexes in indexes_by_unique_key.values():
        findings.append(
            checks[indexes[0]]
            .failing(df)
            .selectExpr(*(f"1 AS failed_{index}" for index in indexes))
        )
    return (
        union_by_name(findings)
        .selectExpr(
            f"array({', '.join(result_exprs)}) AS results",
            "coalesce(sum(row_count), 0) AS row_count",
        )
        .selectExpr("inline(results)", "row_count")
        .selectExpr(
            "check_name",
            "column_name",
            "failures",
            "IF(failures > 0, 'fail', 'pass') AS status",
            "row_count",
        )
    )


def build_check_report(
    tables: Mapping[str, DataFrame], checks: Mapping[str, Sequence[Check]]
) -> DataFrame:
    """Run each table's checks and union the results, with the table name in `model_name`."""
    return union_by_name(
        run_checks(df, checks[name]).selectExpr(
            f"'{name}' AS model_name", "* EXCEPT (row_count)"
        )
        for name, df in tables.items()
    )
