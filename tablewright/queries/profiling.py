"""Data profiling queries: table shape, null counts, duplicates and frequent values."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tablewright.ml.dummies import summarize_encoding_widths
from tablewright.operators import duplicates, frequencies, profile, sketches
from tablewright.operators.columns import data_columns
from tablewright.operators.features import with_title
from tablewright.queries.tables import (
    EXAMS,
    HOUSING,
    LATE_PASSENGERS,
    PASSENGER_KEY,
    PASSENGER_TEXT_COLUMNS,
    PASSENGERS,
    STUDY,
    load,
)
from tablewright.session import union_all
from tablewright.sources.inputs import read_input

RECORD_TABLES = (PASSENGERS, LATE_PASSENGERS, HOUSING, EXAMS, STUDY)


def union_table_reports(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    report_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``report_fn`` to each table and union the results with a leading ``dataset`` column."""
    return union_all(
        report_fn(load(spark, data_dir, table)).select(lit(table).alias("dataset"), "*")
        for table in tables
    )


def preview_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five passenger rows with the lowest IDs, along with the full table's shape."""
    return profile.preview(
        read_input(spark, f"{data_dir}/{PASSENGERS}.parquet"), PASSENGER_KEY
    )


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and data columns of each record table."""
    return union_table_reports(spark, data_dir, RECORD_TABLES, profile.table_shape)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column in the passenger and late passenger tables, for comparison."""
    return union_table_reports(
        spark, data_dir, (PASSENGERS, LATE_PASSENGERS), profile.missing_counts
    )


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate rows in each record table, excluding first occurrences."""
    return union_table_reports(
        spark, data_dir, RECORD_TABLES, duplicates.duplicate_count
    )


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report column types, null counts, shape and duplicate counts for the four main tables."""
    tables = (PASSENGERS, HOUSING, EXAMS, STUDY)
    return union_table_reports(spark, data_dir, tables, profile.quality_report)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank the values of the passenger label, title and ticket columns."""
    passengers = with_title(load(spark, data_dir, PASSENGERS))
    return frequencies.ranked_value_counts(passengers, ["survived", "title", "ticket"])


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each passenger column's distinct count and its width after automatic encoding."""
    return summarize_encoding_widths(load(spark, data_dir, PASSENGERS))


def column_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mode of each housing column and the number of tied values."""
    housing = load(spark, data_dir, HOUSING)
    return frequencies.column_modes(housing, data_columns(housing))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each passenger and housing column in one scan per table."""

    def estimate_cardinality(df: DataFrame) -> DataFrame:
        return sketches.estimated_distinct_counts(df, df.columns)

    return union_table_reports(
        spark, data_dir, (PASSENGERS, HOUSING), estimate_cardinality
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the counts of frequent values (1% threshold) in each passenger text column."""
    return sketches.frequent_values(
        load(spark, data_dir, PASSENGERS), PASSENGER_TEXT_COLUMNS, 0.01
    )
