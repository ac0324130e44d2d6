"""Exact value counts, distinct counts and modes, for columns of any cardinality."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    expr,
    lit,
    max_by,
    min_by,
    struct,
    zeroifnull,
)

from tablewright.functions.names import quoted
from tablewright.operators.columns import nan_to_null, select_columns
from tablewright.operators.ranking import with_global_position
from tablewright.session import small_table
from tablewright.task_sizes import bounded_tasks


def count_values(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Count the values of several columns in one scan and one pre-aggregated shuffle.

    Returns ``column_name``, ``value_text``, ``n_rows`` and a ``sort_key`` that orders a column's
    values by their original type. Missing values are counted under a null ``value_text``.
    """
    selected_df = nan_to_null(select_columns(df, names))
    # Unpivot into one column per data type, so only distinct values need to be cast to string.
    data_types = list(dict.fromkeys(field.dataType for field in selected_df.schema))
    value_cols = [f"slot_{i}" for i in range(len(data_types))]
    stack_rows = [
        ", ".join(
            [
                str(i),
                *[
                    quoted(f.name) if f.dataType == dtype else "NULL"
                    for dtype in data_types
                ],
            ]
        )
        for i, f in enumerate(selected_df.schema)
    ]
    stack_expr = expr(f"stack({len(stack_rows)}, {', '.join(stack_rows)})").alias(
        "column_no", *value_cols
    )
    return (
        selected_df.select(stack_expr)
        .groupBy("column_no", *value_cols)
        .agg(count("*").alias("n_rows"))
        .select(
            lit(list(names))[col("column_no")].alias("column_name"),
            coalesce(
                *[col(value_col).cast("string") for value_col in value_cols]
            ).alias("value_text"),
            "n_rows",
            struct(*value_cols).alias("sort_key"),
        )
    )


def present_values(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return ``count_values`` with missing values filtered out."""
    return count_values(df, names).filter("value_text IS NOT NULL")


def sort_key_fields(counts_df: DataFrame) -> list[Column]:
    """Return the fields of ``sort_key``, which are much faster to sort by than the struct."""
    return [
        col("sort_key")[field_name]
        for field_name in counts_df.schema["sort_key"].dataType.names
    ]


def aggregate_by_column(
    stats_df: DataFrame, names: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by ``column_name``, returning a row even for columns with no values."""
    names_df = small_table(
        stats_df.sparkSession, [(name,) for name in names], "column_name string"
    )
    padded_df = stats_df.unionByName(names_df, allowMissingColumns=True)
    return padded_df.groupBy("column_name").agg(*aggregates)


def value_counts(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return each column's non-missing values and their counts, most frequent first."""
    counts_df = present_values(df, names).drop("sort_key")
    return counts_df.orderBy("column_name", desc("n_rows"), "value_text")


def ranked_value_counts(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return value counts with a 1-based ``value_rank`` per column; ``value_text`` breaks ties."""
    counts_df = present_values(df, names).drop("sort_key")
    sort_order = [desc("n_rows"), asc("value_text")]
    with bounded_tasks(select_columns(df, names)):
        ranked_df = with_global_position(
            counts_df, sort_order, "value_rank", within="column_name"
        )
    return ranked_df.select(
        *counts_df.columns, (col("value_rank") + 1).alias("value_rank")
    )


def distinct_counts(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Count the distinct non-missing values in each column."""
    return aggregate_by_column(
        count_values(df, names), names, count("value_text").alias("n_distinct")
    )


def column_modes(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return each column's mode, its count, and the number of values tied at that count.

    Ties resolve to the smallest value. Spark's built-in ``mode`` is avoided because it would hold
    all distinct values in a single task.
    """
    by_count_df = (
        present_values(df, names)
        .groupBy("column_name", "n_rows")
        .agg(
            min_by("value_text", "sort_key").alias("smallest"),
            count("*").alias("n_tied"),
        )
    )
    return aggregate_by_column(
        by_count_df,
        names,
        max_by("smallest", "n_rows").alias("mode_text"),
        zeroifnull(F.max("n_rows")).alias("n_rows"),
        zeroifnull(max_by("n_tied", "n_rows")).alias("n_tied"),
    )


def modes(df: DataFrame, names: Sequence[str]) -> dict[str, str | None]:
    """Return each column's mode as a string (smallest on ties), or None if it has no values."""
    if not names:
        return {}
    mode_expr = min_by("value_text", struct(-col("n_rows"), "sort_key"))
    # On its own, a string aggregate uses sort-based aggregation over all of a task's distinct values.
    # Adding collect_set makes Spark use hash aggregation, keeping only each column's current mode.
    column_name_expr = collect_set("column_name")[0]
    modes_df = (
        present_values(df, names)
        .groupBy("column_name")
        .agg(column_name_expr, mode_expr)
    )
    with bounded_tasks(select_columns(df, names)):
        mode_by_column = {name: mode for _, name, mode in modes_df.collect()}
    return {name: mode_by_column.get(name) for name in names}
