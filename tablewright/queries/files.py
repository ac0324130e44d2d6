"""Queries that validate, load and export CSV files and merge late-arriving data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablewright.operators.duplicates import materialize_distinct
from tablewright.plans.csv_loading import load_and_clean_csv, load_csv
from tablewright.plans.deliveries import merge_delivery
from tablewright.plans.exports import export_train_test
from tablewright.queries.tables import (
    CSV_FILES,
    HOUSING,
    HOUSING_TEXT_COLUMNS,
    LATE_PASSENGERS,
    PASSENGER_TEXT_COLUMNS,
    PASSENGERS,
    data_schema,
    load,
)
from tablewright.session import run_concurrently, union_all
from tablewright.sources import csv_records
from tablewright.sources.csv_lines import explode_lines
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.scratch import released


def csv_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the complete, too short, too long and badly quoted lines in each CSV file."""
    return csv_records.audit_files(
        _load_csv_lines(spark, data_dir), ["dataset", "file_name"]
    )


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each CSV column and count its values and nulls, per dataset."""
    return csv_records.column_report(_load_csv_lines(spark, data_dir))


def csv_numeric_check(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Find non-numeric values in numeric CSV columns. With ``strict``, any match is an error."""
    lines = _load_csv_lines(spark, data_dir)
    invalid_cells = csv_records.find_non_numeric_cells(
        lines, (*PASSENGER_TEXT_COLUMNS, *HOUSING_TEXT_COLUMNS), strict
    )
    return invalid_cells.select(
        "file_id", "line_no", "column_name", "dataset", "bad_text"
    )


def csv_scan_passengers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the passenger CSV files into a typed table, quarantining malformed lines."""
    output = OutputFolder.at(spark, output_dir, "csv_scan_passengers")
    lines = _load_csv_lines(spark, data_dir, "passengers")
    return load_csv(lines, data_schema(PASSENGERS), "passengers", output)


def csv_to_clean_housing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the housing CSV files and write the result as CSV, quarantining malformed lines."""
    output = OutputFolder.at(spark, output_dir, "csv_to_clean_housing")
    lines = _load_csv_lines(spark, data_dir, "housing")
    return load_and_clean_csv(lines, data_schema(HOUSING), "housing", output)


def csv_export_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the passenger table to the CSV directory ``passengers`` and read it back."""
    output = OutputFolder.at(spark, output_dir, "csv_export_round_trip")
    return output.write_csv("passengers", load(spark, data_dir, PASSENGERS))


def feature_target_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export train/test features and targets for passengers and housing, and match them by key."""
    output = OutputFolder.at(spark, output_dir, "feature_target_export")

    def export_passengers() -> DataFrame:
        with released(
            materialize_distinct(load(spark, data_dir, PASSENGERS))
        ) as passengers:
            return export_train_test(passengers, "passengers", output)

    def export_housing() -> DataFrame:
        return export_train_test(load(spark, data_dir, HOUSING), "housing", output)

    return union_all(run_concurrently(spark, export_passengers, export_housing))


def append_late_passengers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge late-arriving rows into the deduplicated ``passengers`` table and return it."""
    output = OutputFolder.at(spark, output_dir, "append_late_passengers")
    existing_df = load(spark, data_dir, PASSENGERS)
    late_df = load(spark, data_dir, LATE_PASSENGERS)
    return merge_delivery(existing_df, late_df, "passengers", output)


def _load_csv_lines(
    spark: SparkSession, data_dir: str, dataset: str | None = None
) -> DataFrame:
    files = load(spark, data_dir, CSV_FILES)
    return explode_lines(files.filter(col("dataset") == dataset) if dataset else files)
