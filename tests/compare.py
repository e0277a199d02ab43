"""Helpers for comparing Spark results with the reference SQL definitions."""

from __future__ import annotations

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from termwise.sources.feeds import SCHEMAS


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet feeds in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Only floats are compared with a tolerance."""
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in expected.column_names:
        if pa.types.is_floating(expected[name].type):
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-9, err_msg=name
            )
            assert actual[name].is_null().equals(expected[name].is_null()), name
        elif not actual[name].equals(expected[name]):
            for row, expected_row in zip(
                actual.to_pylist(), expected.to_pylist(), strict=True
            ):
                assert (
                    row[name] == expected_row[name]
                ), f"{name} differs:\n{row}\n{expected_row}"


def _sort_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data if isinstance(data, pa.Table) else data.toArrow()
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
