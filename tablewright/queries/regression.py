"""Queries that fit individual regression models for exam scores and house prices."""

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession

from tablewright.ml.base import PREDICTION_COL
from tablewright.ml.dummies import AutoEncoder
from tablewright.ml.evaluation import fit_if_possible
from tablewright.ml.linear import COEFFICIENTS_SCHEMA, LeastSquares
from tablewright.ml.selection import holdout_predictions, standard_models
from tablewright.operators.columns import ROW_NO, numeric_columns
from tablewright.operators.splits import SPLIT
from tablewright.plans.cleaning import clean_table
from tablewright.plans.model_selection import select_model
from tablewright.queries.tables import (
    EXAMS,
    HOUSING,
    SCORE,
    SCORE_PROBLEM,
    load,
    materialize_study_records,
    load_clean_study_records,
)
from tablewright.session import small_table
from tablewright.sources.outputs import OutputFolder


def build_score_estimator(name: str) -> Estimator:
    """Build the named standard estimator to predict exam scores from the study features."""
    return standard_models(SCORE_PROBLEM)[name]


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the least-squares coefficients of exam score on the three study features."""
    return _fit_coefficients(
        build_score_estimator("linear"), load_clean_study_records(spark, data_dir)
    )


def polynomial_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the least-squares coefficients of exam score on all terms up to degree 2."""
    return _fit_coefficients(
        build_score_estimator("polynomial"), load_clean_study_records(spark, data_dir)
    )


def ridge_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exam score coefficients with L2 regularization of strength 1."""
    return _fit_coefficients(
        build_score_estimator("ridge"), load_clean_study_records(spark, data_dir)
    )


def lasso_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exam score coefficients with L1 regularization of strength 0.1."""
    return _fit_coefficients(
        build_score_estimator("lasso"), load_clean_study_records(spark, data_dir)
    )


def elastic_net_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exam score coefficients with an equal L1/L2 mix of strength 0.1."""
    return _fit_coefficients(
        build_score_estimator("elastic_net"), load_clean_study_records(spark, data_dir)
    )


def decision_tree_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a deep decision tree on the training set and return each row's split and prediction."""
    return _fit_predict(
        build_score_estimator("tree"), materialize_study_records(spark, data_dir)
    )


def random_forest_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest of 100 trees and return each row's split and prediction."""
    return _fit_predict(
        build_score_estimator("forest"), materialize_study_records(spark, data_dir)
    )


def gradient_boosting_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 100 gradient-boosted trees of depth 3 and return each row's split and prediction."""
    return _fit_predict(
        build_score_estimator("boosting"), materialize_study_records(spark, data_dir)
    )


def score_with_saved_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a polynomial model, save it as ``model``, then reload it to predict exam scores."""
    output = OutputFolder.at(spark, output_dir, "score_with_saved_model")
    output.write_model(
        "model",
        build_score_estimator("polynomial").fit(
            load_clean_study_records(spark, data_dir)
        ),
    )
    predictions = output.read_model("model").transform(load(spark, data_dir, EXAMS))
    return predictions.select("student_id", SCORE, PREDICTION_COL)


def housing_price_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the least-squares coefficients of price on the cleaned numeric and dummy features."""
    housing = clean_table(load(spark, data_dir, HOUSING).filter("price IS NOT NULL"))
    encoder = AutoEncoder(binaryCodes=False, listCol="dummies").fit(housing)
    estimator = LeastSquares(
        inputCols=numeric_columns(housing, ["price"]),
        dummies=list(encoder.dummy_columns),
        listCol="dummies",
        labelCol="price",
    )
    return _fit_coefficients(estimator, encoder.transform(housing))


def select_price_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict prices for the cleaned housing rows with four models, then select and save the best."""
    output = OutputFolder.at(spark, output_dir, "select_price_model")
    return select_model(load(spark, data_dir, HOUSING), output)


def _fit_coefficients(estimator: Estimator, rows: DataFrame) -> DataFrame:
    spark = rows.sparkSession
    model = fit_if_possible(estimator, rows)
    return (
        model.coefficients(spark)
        if model
        else small_table(spark, [], COEFFICIENTS_SCHEMA)
    )


def _fit_predict(estimator: Estimator, rows: DataFrame) -> DataFrame:
    predictions = holdout_predictions(rows, SCORE_PROBLEM, estimator)
    return predictions.select(ROW_NO, SCORE, SPLIT, PREDICTION_COL)
