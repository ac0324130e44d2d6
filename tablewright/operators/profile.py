"""Profile a table's shape, schema, missing values and duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    explode,
    expr,
    lit,
    map_from_arrays,
    try_divide,
    zeroifnull,
)

from tablewright.functions.names import quoted
from tablewright.operators.columns import ROW_NO, data_columns, nan_to_null
from tablewright.operators.duplicates import N_COPIES, count_duplicates
from tablewright.operators.ranking import head_rows
from tablewright.session import small_table


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with the row count and the number of data columns."""
    return df.agg(
        count("*").alias("n_rows"), lit(len(data_columns(df))).alias("n_columns")
    )


def schema_profile(df: DataFrame) -> DataFrame:
    """Return the name, one-based position and data type of each data column."""
    dtypes = df.drop(ROW_NO).dtypes
    rows = [
        (name, position, dtype)
        for position, (name, dtype) in enumerate(dtypes, start=1)
    ]
    return small_table(
        df.sparkSession, rows, "column_name string, column_pos int, data_type string"
    )


def preview(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows by key, with the full table's row and column counts added."""
    [shape] = table_shape(df).collect()
    return head_rows(df, key, n).withColumns(
        {"n_rows": lit(shape.n_rows).cast("long"), "n_columns": lit(shape.n_columns)}
    )


def _missing_counts_map(names: list[str], weight: str) -> Column:
    count_exprs = [
        f"coalesce(sum(if({quoted(name)} IS NULL, {weight}, 0L)), 0L)" for name in names
    ]
    return map_from_arrays(lit(names), expr(f"array({', '.join(count_exprs)})"))


def missing_counts(df: DataFrame) -> DataFrame:
    """Return the row count and the count and fraction of null or NaN values per data column.

    This is a single fixed-width aggregation, so it also works on streaming DataFrames.
    """
    totals_df = nan_to_null(df).agg(
        count("*").alias("n_rows"),
        _missing_counts_map(data_columns(df), "1L").alias("missing"),
    )
    return totals_df.select(
        "n_rows", explode("missing").alias("column_name", "n_missing")
    ).select(
        "column_name",
        "n_rows",
        "n_missing",
        try_divide("n_missing", "n_rows").alias("missing_share"),
    )


def quality_report(df: DataFrame, n_distinct: int | None = None) -> DataFrame:
    """Report each data column's position, type and missing count.

    Every row also includes the table's shape and duplicate count. Jobs that have already
    deduplicated the table can pass the distinct row count as ``n_distinct`` to avoid a shuffle.
    """
    names = data_columns(df)
    if n_distinct is None:
        source_df = count_duplicates(df)
        weight = N_COPIES
        distinct_count = count("*")
    else:
        source_df = nan_to_null(df)
        weight = "1L"
        distinct_count = lit(n_distinct)
    n_rows = zeroifnull(F.sum(expr(weight)))
    totals_df = source_df.agg(
        _missing_counts_map(names, weight).alias("missing"),
        n_rows.alias("n_rows"),
        lit(len(names)).alias("n_columns"),
        (n_rows - distinct_count).alias("n_duplicates"),
    )
    metrics_df = totals_df.select(
        explode("missing").alias("column_name", "n_missing"), "*"
    )
    return broadcast(schema_profile(df)).join(metrics_df.drop("missing"), "column_name")
