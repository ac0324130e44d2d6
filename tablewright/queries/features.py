"""Derive and scale numeric features."""

from pyspark.ml import Estimator, Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from tablewright.functions.numeric import double
from tablewright.ml.imputers import FillModel, MedianImputer
from tablewright.ml.preprocessors import build_scaling_pipeline
from tablewright.ml.scalers import (
    MinMaxScaler,
    RobustScaler,
    ScalerModel,
    StandardScaler,
)
from tablewright.ml.transforms import (
    EqualWidthBinner,
    FeaturePipeline,
    LogIfNonNegative,
)
from tablewright.operators import features
from tablewright.operators.columns import ROW_NO, cast_numeric
from tablewright.operators.quantiles import quartiles
from tablewright.queries.tables import (
    HOUSING,
    HOUSING_NUMERIC_COLUMNS,
    LATE_PASSENGERS,
    PASSENGER_FEATURES,
    PASSENGER_KEY,
    PASSENGER_NUMERIC_COLUMNS,
    PASSENGERS,
    STUDY,
    STUDY_FEATURES,
    load_distinct_passengers,
    load,
)
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.scratch import released

# Column names for the second-degree terms of the study features.
_TERM_COLUMNS = {
    "study_hours^2": "hours_sq",
    "study_hours*attendance": "hours_attendance",
    "study_hours*assignment_score": "hours_assignment",
    "attendance^2": "attendance_sq",
    "attendance*assignment_score": "attendance_assignment",
    "assignment_score^2": "assignment_sq",
}


def passenger_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive title, name length, family size and an ``is_alone`` flag for every passenger row."""
    return (
        load(spark, data_dir, PASSENGERS)
        .transform(features.with_title)
        .transform(features.with_name_length)
        .transform(features.with_family_size)
        .transform(features.with_is_alone)
        .select(PASSENGER_KEY, "title", "name_length", "family_size", "is_alone")
    )


def housing_price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive smoothed price per area and a price ``category`` from three equal-width bins."""
    housing = features.with_price_per_area(load(spark, data_dir, HOUSING))
    binned_df = EqualWidthBinner(inputCol="price").fit(housing).transform(housing)
    return binned_df.select(ROW_NO, "price", "area", "price_per_area", "category")


def log_if_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-transform the non-negative housing columns and list them in ``logged_columns``."""
    housing = cast_numeric(
        _load_housing_numeric(spark, data_dir), HOUSING_NUMERIC_COLUMNS
    )
    model = LogIfNonNegative().fit(housing)
    logged_cols = ",".join(model.get("loggedCols"))
    return model.transform(housing).withColumn("logged_columns", lit(logged_cols))


def polynomial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the study features into all polynomial terms up to degree two."""
    terms = features.polynomial_terms(STUDY_FEATURES, degree=2)
    term_cols = [
        term.alias(_TERM_COLUMNS.get(name, name)) for name, term in terms.items()
    ]
    return load(spark, data_dir, STUDY).select(
        ROW_NO, lit(1.0).alias("bias"), *term_cols
    )


def transform_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute, scale and, where possible, log-transform passenger columns, and derive features."""
    passengers = load_distinct_passengers(
        spark, data_dir, [*PASSENGER_NUMERIC_COLUMNS, "full_name"]
    )
    stages = [
        MedianImputer(inputCols=PASSENGER_NUMERIC_COLUMNS),
        FeaturePipeline(inputCols=PASSENGER_NUMERIC_COLUMNS),
    ]
    return (
        Pipeline(stages=stages).fit(passengers).transform(passengers).drop("full_name")
    )


def standard_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scale the numeric housing columns to zero mean and unit variance. Saves the ``scaler``."""
    output = OutputFolder.at(spark, output_dir, "standard_scale")
    return _scale_and_save(
        StandardScaler(), _load_housing_numeric(spark, data_dir), output
    )


def minmax_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scale the numeric study columns to the range [0, 1]. Saves the ``scaler``."""
    output = OutputFolder.at(spark, output_dir, "minmax_scale")
    return _scale_and_save(MinMaxScaler(), load(spark, data_dir, STUDY), output)


def robust_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scale the numeric housing columns by median and interquartile range. Saves the ``scaler``."""
    output = OutputFolder.at(spark, output_dir, "robust_scale")
    return _scale_and_save(
        RobustScaler(), _load_housing_numeric(spark, data_dir), output
    )


def approx_impute_and_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and robust-scale price and area using approximate quartiles, also returned."""
    housing = load(spark, data_dir, HOUSING)
    quartiles_by_col = quartiles(housing, ["price", "area"], exact=False)
    imputer = FillModel(
        medians={name: stats.median for name, stats in quartiles_by_col.items()}
    )
    scaler = ScalerModel(
        scales={
            name: (stats.median, stats.iqr or 1.0)
            for name, stats in quartiles_by_col.items()
        }
    )
    column_structs = [
        struct(
            lit(name).alias("column_name"),
            col(f"raw.{name}").alias("raw_value"),
            double(stats.q1).alias("q1"),
            double(stats.median).alias("median_value"),
            double(stats.q3).alias("q3"),
            col(name).alias("scaled_value"),
        )
        for name, stats in quartiles_by_col.items()
    ]
    scaled_df = scaler.transform(
        imputer.transform(housing.withColumn("raw", struct(*quartiles_by_col)))
    )
    return scaled_df.select(ROW_NO, inline(array(*column_structs)))


def numeric_preprocessor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a ``preprocessor`` fit on existing passengers; impute and scale late-arriving ones."""
    output = OutputFolder.at(spark, output_dir, "numeric_preprocessor")
    with released(
        load_distinct_passengers(spark, data_dir, PASSENGER_FEATURES)
    ) as train_df:
        output.write_model(
            "preprocessor", build_scaling_pipeline(PASSENGER_FEATURES).fit(train_df)
        )
    late_passengers = load(spark, data_dir, LATE_PASSENGERS).select(*train_df.columns)
    return output.read_model("preprocessor").transform(late_passengers)


def _load_housing_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, HOUSING).select(ROW_NO, *HOUSING_NUMERIC_COLUMNS)


def _scale_and_save(
    scaler: Estimator, df: DataFrame, output: OutputFolder
) -> DataFrame:
    model = scaler.fit(df)
    output.write_model("scaler", model)
    return model.transform(df)
