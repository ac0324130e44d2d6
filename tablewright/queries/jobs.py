"""End-to-end jobs for the passenger, exam and housing tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from tablewright.functions.numeric import double
from tablewright.operators.columns import ROW_NO, numeric_columns
from tablewright.operators.splits import SPLIT
from tablewright.plans.classification import (
    ClassificationSettings,
    prepare_classification,
)
from tablewright.plans.preprocessing import (
    DUMMIES,
    PreprocessSettings,
    preprocess,
    preprocess_all,
)
from tablewright.plans.regression_study import run_study
from tablewright.plans.statistics_report import report_statistics
from tablewright.queries.tables import (
    EXAMS,
    HOUSING,
    PASSENGER_KEY,
    PASSENGERS,
    STUDY,
    load,
)
from tablewright.sources.outputs import OutputFolder

# Features that are each expected to be a single numeric column after preprocessing.
_HOUSING_FEATURES = (
    "price",
    "area",
    "bedrooms",
    "bathrooms",
    "stories",
    "mainroad",
    "guestroom",
    "basement",
    "hotwaterheating",
    "airconditioning",
    "parking",
    "prefarea",
)
_PASSENGER_FEATURES = ("survived", "pclass", "sex", "age", "sibsp", "parch", "fare")

# Name, ticket and cabin yield about one dummy variable per row, so list only the active ones.
_LIST_DUMMIES_SETTINGS = PreprocessSettings(list_dummies=True)


def prepare_classification_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean, encode, split and scale the passengers, imputing missing ages with the median fare."""
    output = OutputFolder.at(spark, output_dir, "prepare_classification_dataset")
    settings = ClassificationSettings(median_sources={"age": "fare"})
    return prepare_classification(load(spark, data_dir, PASSENGERS), output, settings)


def statistics_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize exam score distribution, correlations, pass rates and outliers in one row."""
    output = OutputFolder.at(spark, output_dir, "statistics_report")
    return report_statistics(load(spark, data_dir, EXAMS), output)


def regression_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare eight exam score models on a holdout set and by cross-validation."""
    output = OutputFolder.at(spark, output_dir, "regression_study")
    return run_study(load(spark, data_dir, STUDY), output)


def preprocess_housing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Preprocess the housing table, fitting every step on all retained rows."""
    output = OutputFolder.at(spark, output_dir, "preprocess_housing")
    df = preprocess(load(spark, data_dir, HOUSING), "housing", output).rows
    output_cols = [
        ROW_NO,
        *_HOUSING_FEATURES,
        DUMMIES,
        "price_per_area",
        "category",
        SPLIT,
    ]
    return _to_fixed_schema(df, _HOUSING_FEATURES).select(*output_cols)


def preprocess_passengers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Preprocess the passenger table with sparse encoding and a stratified split."""
    output = OutputFolder.at(spark, output_dir, "preprocess_passengers")
    df = preprocess(
        load(spark, data_dir, PASSENGERS), "passengers", output, _LIST_DUMMIES_SETTINGS
    ).rows
    output_cols = [
        PASSENGER_KEY,
        *_PASSENGER_FEATURES,
        DUMMIES,
        "family_size",
        "category",
        SPLIT,
    ]
    return _to_fixed_schema(df, _PASSENGER_FEATURES).select(*output_cols)


def preprocess_split_first(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Preprocess housing, fitting encoding and scaling on training rows only. Price is unscaled."""
    output = OutputFolder.at(spark, output_dir, "preprocess_split_first")
    settings = PreprocessSettings(split_first=True)
    df = preprocess(load(spark, data_dir, HOUSING), "housing", output, settings).rows
    output_cols = [ROW_NO, SPLIT, *_HOUSING_FEATURES, DUMMIES, "category"]
    return _to_fixed_schema(df, _HOUSING_FEATURES).select(*output_cols)


def preprocess_all_datasets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Preprocess the passenger and housing tables in one run and report row counts per stage."""
    output = OutputFolder.at(spark, output_dir, "preprocess_all_datasets")
    tables = {
        "passengers": load(spark, data_dir, PASSENGERS),
        "housing": load(spark, data_dir, HOUSING),
    }
    return preprocess_all(tables, output, {"passengers": _LIST_DUMMIES_SETTINGS})


def _to_fixed_schema(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Make the schema independent of the data by setting missing or non-numeric features to null."""
    numeric_cols = numeric_columns(df)
    null_cols = {name: double(None) for name in features if name not in numeric_cols}
    return df.withColumns({**null_cols, DUMMIES: array_join(DUMMIES, "|")})
