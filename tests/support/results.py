"""Helpers for comparing results with each other and with the reference SQL."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import date

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from firstdue import specs
from firstdue.plans.options import RUN_DATE
from firstdue.sources.schemas import SCHEMAS


def expected_result(
    query_name: str, data_dir: str, run_date: date = RUN_DATE
) -> pa.Table:
    """Run the named reference query in DuckDB over the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(
            specs.build_statement(query_name, run_date)
        ).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as plain tuples, sorted by value."""
    table = _to_arrow(result)
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, ignoring floats because their last digits may differ."""

    def sort_key(row: tuple) -> list[tuple]:
        return [
            () if value is None or isinstance(value, float) else (value,)
            for value in row
        ]

    return sorted(rows, key=sort_key)


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, including duplicates and ignoring row order."""
    actual, expected = _to_arrow(actual), _to_arrow(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected), strict=True
    ):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"


def get_initial_plan(df: DataFrame) -> str:
    """Return the initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df._jdf.queryExecution().toRdd().count()
    return get_initial_plan(df).split("== Initial Plan ==")[0]


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _is_close(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-12)
    return value == other
