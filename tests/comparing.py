"""Helpers for comparing tables regardless of row order."""

import io
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from tablewright.queries.tables import TABLE_DDL

TableLike = DataFrame | pd.DataFrame | pa.Table | Iterable[Sequence]


def to_tuples(table: TableLike) -> list[tuple]:
    """Convert a table to tuples, with None for null.

    NaN is treated as null only for pandas input, since pandas conflates the two.
    """
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pd.DataFrame):
        table = pa.Table.from_pandas(table, preserve_index=False)
    if isinstance(table, pa.Table):
        return list(zip(*[column.to_pylist() for column in table.columns]))
    return [tuple(row) for row in table]


def _sort_key(row: tuple) -> list[tuple]:
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def assert_same_rows(
    actual: TableLike, expected: TableLike, tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order, counting duplicates. Only floats use the tolerance."""
    actual_rows = sorted(to_tuples(actual), key=_sort_key)
    expected_rows = sorted(to_tuples(expected), key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows):
        matches = [
            _values_match(*pair, tolerance)
            for pair in zip(row, expected_row, strict=True)
        ]
        assert all(matches), f"{row} instead of {expected_row}"


def assert_same_table(
    actual: pd.DataFrame, expected: pd.DataFrame, tolerance: float = 1e-9
) -> None:
    """Run ``assert_same_rows`` on only the columns present in ``expected``."""
    assert_same_rows(actual[list(expected.columns)], expected, tolerance)


def get_physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the query plan of each DataFrame collected, written or streamed in the block."""
    df_class, plans = type(spark.range(0)), []

    def with_plan_capture(action):
        def wrapper(df):
            execution = df._jdf.queryExecution()
            plan = execution.analyzed() if df.isStreaming else execution.executedPlan()
            plans.append(plan.toString())
            return action(df)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "collect", with_plan_capture(df_class.collect))
        for name in ("write", "writeStream"):
            patch.setattr(
                df_class,
                name,
                property(with_plan_capture(getattr(df_class, name).fget)),
            )
        yield plans


def run_duckdb_sql(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in TABLE_DDL:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        result = connection.sql(statement)
        return result.columns, result.fetchall()
