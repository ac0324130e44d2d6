"""Deduplicate rows, impute missing values, normalize values and trim outliers."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.ml.imputers import MedianImputer, ModeImputer
from tablewright.operators import outliers, tidy
from tablewright.operators.duplicates import count_duplicates, deduplicate
from tablewright.operators.statistics import describe
from tablewright.plans import cleaning
from tablewright.queries.tables import (
    HOUSING,
    HOUSING_NUMERIC_COLUMNS,
    PASSENGER_FEATURES,
    PASSENGER_KEY,
    PASSENGER_NUMERIC_COLUMNS,
    PASSENGER_TEXT_COLUMNS,
    PASSENGERS,
    load_distinct_passengers,
    load,
)
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.scratch import materialize, released
from tablewright.task_sizes import bounded_tasks


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate housing rows, keeping the first occurrence and the count as ``n_copies``."""
    return count_duplicates(load(spark, data_dir, HOUSING))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric passenger features with each column's exact median."""
    passengers = load_distinct_passengers(spark, data_dir, PASSENGER_FEATURES)
    imputer = MedianImputer(inputCols=PASSENGER_FEATURES, countCol="n_filled")
    return imputer.fit(passengers).transform(passengers)


def impute_from_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in both passenger age and fare with the median fare."""
    input_cols = ["age", "fare"]
    passengers = load_distinct_passengers(spark, data_dir, input_cols)
    imputer = MedianImputer(
        inputCols=input_cols, sourceCols={"age": "fare"}, countCol="n_filled"
    )
    return imputer.fit(passengers).transform(passengers)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the passenger text columns with each column's mode."""
    passengers = load_distinct_passengers(spark, data_dir, PASSENGER_TEXT_COLUMNS)
    return ModeImputer(countCol="n_filled").fit(passengers).transform(passengers)


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip and lowercase the text columns of every passenger row."""
    passengers = load(spark, data_dir, PASSENGERS)
    return tidy.normalize_text(
        passengers.select(PASSENGER_KEY, *PASSENGER_TEXT_COLUMNS)
    )


def filter_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passenger rows whose numeric values are all non-null and non-negative."""
    return tidy.keep_non_negative(
        load(spark, data_dir, PASSENGERS), PASSENGER_NUMERIC_COLUMNS
    )


def round_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round the numeric columns of every passenger row to two decimal places."""
    passengers = load(spark, data_dir, PASSENGERS)
    return tidy.round_numbers(
        passengers.select(PASSENGER_KEY, *PASSENGER_NUMERIC_COLUMNS)
    )


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passengers, impute nulls, normalize text and drop rows with negative values."""
    return cleaning.clean_table(load(spark, data_dir, PASSENGERS), [PASSENGER_KEY])


def remove_outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove IQR outliers from the housing data, one numeric column at a time."""
    return outliers.trim_outliers(
        load(spark, data_dir, HOUSING), HOUSING_NUMERIC_COLUMNS
    )


def outlier_trim_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the IQR fences and number of passengers dropped at each outlier trimming step."""
    with released(
        load_distinct_passengers(spark, data_dir, PASSENGER_NUMERIC_COLUMNS)
    ) as df:
        return outliers.trim_audit(
            df, outliers.compute_trim_steps(df, PASSENGER_NUMERIC_COLUMNS)
        )


def approx_outlier_trim(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``trimmed_housing`` using approximate quartiles and return an audit of each step."""
    housing = load(spark, data_dir, HOUSING)
    steps = outliers.compute_trim_steps(housing, HOUSING_NUMERIC_COLUMNS, exact=False)
    output = OutputFolder.at(spark, output_dir, "approx_outlier_trim")
    output.write_table("trimmed_housing", outliers.filter_within_fences(housing, steps))
    return outliers.trim_audit(housing, steps).drop("n_missing", "n_below", "n_above")


def clean_trim_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics of numeric housing columns after cleaning and outlier removal."""
    housing = load(spark, data_dir, HOUSING)
    with bounded_tasks(housing):
        distinct_df = materialize(deduplicate(housing).select(*HOUSING_NUMERIC_COLUMNS))
    with released(distinct_df) as df:
        valid_df = tidy.keep_non_negative(
            MedianImputer().fit(df).transform(df), HOUSING_NUMERIC_COLUMNS
        )
        return describe(
            outliers.trim_outliers(valid_df, HOUSING_NUMERIC_COLUMNS),
            HOUSING_NUMERIC_COLUMNS,
        )
