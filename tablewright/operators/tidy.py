"""Stateless row-level cleaning transformations that need no fitting or shuffle."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bround
from pyspark.sql.types import DecimalType

from tablewright.functions.names import column, quoted
from tablewright.functions.numeric import number, round_half_even
from tablewright.functions.text import normalized
from tablewright.operators.columns import (
    floating_columns,
    transform_columns,
    text_columns,
)


def normalize_text(df: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Trim and lowercase every string column. Blank strings become empty, not null."""
    return transform_columns(df, text_columns(df, exclude), normalized)


def round_numbers(
    df: DataFrame, places: int = 2, exclude: Collection[str] = ()
) -> DataFrame:
    """Round every floating-point and decimal column using half-even rounding."""
    float_cols = {
        name: round_half_even(number(name), places)
        for name in floating_columns(df, exclude)
    }
    decimal_cols = {
        field.name: bround(column(field.name), places)
        for field in df.schema
        if isinstance(field.dataType, DecimalType) and field.name not in exclude
    }
    return df.withColumns(float_cols | decimal_cols)


def keep_non_negative(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop rows with a negative, null or NaN value in any of the given columns."""
    # Compare the columns directly so the predicates can be pushed down to the Parquet scan.
    predicates = [f"{quoted(name)} >= 0" for name in names]
    predicates += [
        f"NOT isnan({quoted(name)})" for name in floating_columns(df) if name in names
    ]
    return df.filter(" AND ".join(predicates) or "true")
