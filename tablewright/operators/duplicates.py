"""Find and remove duplicate rows.

Rows are duplicates if they match on every column except the row number, with missing values
treated as equal. Duplicates are partially aggregated before the shuffle, so a row repeated a
billion times shuffles only one row per task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from tablewright.functions.names import quoted
from tablewright.operators.columns import (
    ROW_NO,
    data_columns,
    nan_to_null,
    select_columns,
)
from tablewright.sources.scratch import Materializer, materialize
from tablewright.task_sizes import bounded_tasks

N_COPIES = "n_copies"


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return each distinct row with its lowest row number and its number of occurrences."""
    row_no_aggs = [F.min(ROW_NO).alias(ROW_NO)] if ROW_NO in df.columns else []
    grouped = nan_to_null(df).groupBy(*map(quoted, data_columns(df)))
    return select_columns(
        grouped.agg(*row_no_aggs, count("*").alias(N_COPIES)), [*df.columns, N_COPIES]
    )


def deduplicate(df: DataFrame) -> DataFrame:
    """Remove duplicate rows, keeping the first occurrence."""
    return count_duplicates(df).drop(N_COPIES)


def materialize_distinct(
    df: DataFrame, materializer: Materializer = materialize
) -> DataFrame:
    """Run ``deduplicate`` with bounded task sizes and materialize the result for reuse."""
    with bounded_tasks(df):
        return materializer(deduplicate(df))


def duplicate_count(df: DataFrame) -> DataFrame:
    """Return one row with the total row count and the number that duplicate an earlier row."""
    return count_duplicates(df).agg(
        zeroifnull(F.sum(N_COPIES)).alias("n_rows"),
        zeroifnull(F.sum(col(N_COPIES) - 1)).alias("n_duplicates"),
    )
