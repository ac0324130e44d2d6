"""Evaluate and compare models that predict exam scores."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, when

from tablewright.functions.numeric import double, round_half_even
from tablewright.ml import resampling, selection
from tablewright.ml.base import PREDICTION_COL
from tablewright.ml.evaluation import evaluate, predict
from tablewright.operators.columns import ROW_NO
from tablewright.operators.splits import NUM_REPEATS, SPLIT, TEST
from tablewright.queries.profiling import union_table_reports
from tablewright.queries.regression import build_score_estimator
from tablewright.queries.tables import (
    EXAMS,
    SCORE,
    SCORE_PROBLEM,
    STUDY,
    materialize_study_records,
)
from tablewright.sources.scratch import released


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute six metrics for a naive baseline that uses the assignment score as the prediction."""
    compute_metrics = partial(
        selection.score_predictions,
        actual=SCORE,
        predicted="assignment_score",
        n_features=1,
    )
    return union_table_reports(spark, data_dir, (EXAMS, STUDY), compute_metrics)


def holdout_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records with the linear baseline's test set predictions, residuals and MAE."""
    df = materialize_study_records(spark, data_dir)
    predictions = selection.holdout_predictions(
        df, SCORE_PROBLEM, build_score_estimator("linear")
    )
    masked_df = predictions.withColumn(
        PREDICTION_COL, when(col(SPLIT) == TEST, col(PREDICTION_COL))
    )
    residuals_df = selection.with_residuals(
        masked_df.select(ROW_NO, SCORE, SPLIT, PREDICTION_COL), SCORE
    )
    [(mae,)] = residuals_df.agg(round_half_even(avg(F.abs("residual")))).collect()
    return residuals_df.withColumn("baseline_mae", double(mae))


def cross_val_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear model's out-of-fold predictions and R2 over five shuffled folds."""
    df = materialize_study_records(spark, data_dir)
    predictions = selection.cross_val_predictions(
        df, SCORE_PROBLEM, build_score_estimator("linear")
    )
    return predictions.select(
        ROW_NO, SCORE, "fold", PREDICTION_COL, "fold_r2", "mean_r2"
    )


def repeated_cross_val_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the polynomial model's out-of-fold predictions and R2 over two k-fold repeats."""
    predictions = selection.cross_val_predictions(
        materialize_study_records(spark, data_dir),
        SCORE_PROBLEM,
        build_score_estimator("polynomial"),
        repeats=NUM_REPEATS,
    )
    return predictions.select(
        ROW_NO, "repeat_no", SCORE, "fold", PREDICTION_COL, "fold_r2", "mean_r2"
    )


def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the ridge model's six holdout metrics and two cross-validated R2s."""
    with released(materialize_study_records(spark, data_dir)) as df:
        comparison = selection.compare_models(
            df, SCORE_PROBLEM, {"ridge": build_score_estimator("ridge")}
        )
    return comparison.table.drop("model_no", "is_best")


def compare_linear_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all metrics for the five linear models on five unshuffled folds to expose drift."""
    models = selection.linear_models(SCORE_PROBLEM)
    with released(materialize_study_records(spark, data_dir)) as df:
        fold_plan = resampling.ordered_folds(df, ROW_NO)
        return evaluate(fold_plan, SCORE_PROBLEM, models).scores.drop("model_no")


def best_model_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best of eight models by holdout and return all its predictions and residuals."""
    df = materialize_study_records(spark, data_dir)
    models = selection.standard_models(SCORE_PROBLEM)
    comparison = selection.compare_on_holdout(df, SCORE_PROBLEM, models)
    residuals_df = selection.with_residuals(
        predict(comparison.best_model, comparison.rows), SCORE
    )
    best_model_col = lit(comparison.best_name).alias("model")
    return residuals_df.select(
        ROW_NO, SCORE, SPLIT, best_model_col, PREDICTION_COL, "residual"
    )


def learning_curve_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear baseline's train and validation R2 at five training set sizes."""
    with released(materialize_study_records(spark, data_dir)) as df:
        return selection.learning_curve(
            df, SCORE_PROBLEM, build_score_estimator("linear")
        )


def learning_curve_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the random forest's train and validation R2 at five training set sizes."""
    with released(materialize_study_records(spark, data_dir)) as df:
        return selection.learning_curve(
            df, SCORE_PROBLEM, build_score_estimator("forest")
        )
