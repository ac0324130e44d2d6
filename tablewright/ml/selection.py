"""Model selection and diagnostics for regressors: comparisons, residuals and learning curves."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from statistics import fmean

from pyspark.ml import Estimator, Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, count_if, expr, when

from tablewright.functions.metrics import ERROR_METRICS, METRICS, regression_metrics
from tablewright.functions.numeric import double, number, round_half_even
from tablewright.ml import resampling
from tablewright.ml.base import PREDICTION_COL
from tablewright.ml.evaluation import (
    ProblemSpec,
    evaluate,
    fit_if_possible,
    predict,
    predict_trials,
)
from tablewright.ml.linear import ElasticNet, Lasso, LeastSquares, Ridge
from tablewright.ml.resampling import LEARNING_CURVE_FRACTIONS
from tablewright.ml.trees import DecisionTree, GradientBoosting, RandomForest
from tablewright.operators.ranking import best_row
from tablewright.operators.splits import (
    NUM_FOLDS,
    NUM_REPEATS,
    SEED,
    SPLIT,
    TEST,
    TEST_FRACTION,
    TRAIN,
    to_exact_fraction,
    with_split,
)
from tablewright.operators.tidy import round_numbers
from tablewright.session import small_table


@dataclass(frozen=True)
class ModelComparison:
    """A ``table`` of scores per model, the best model, and all ``rows`` with a ``split`` column."""

    table: DataFrame
    best_name: str
    best_model: Transformer | None
    rows: DataFrame


def linear_models(problem: ProblemSpec) -> dict[str, Estimator]:
    """Return the five linear candidate estimators by name."""
    return {
        "linear": LeastSquares(**problem.params),
        "polynomial": LeastSquares(**problem.params, degree=2),
        "ridge": Ridge(**problem.params, alpha=1.0),
        "lasso": Lasso(**problem.params, alpha=0.1),
        "elastic_net": ElasticNet(**problem.params, alpha=0.1, l1Share=0.5),
    }


def standard_models(problem: ProblemSpec, seed: int = SEED) -> dict[str, Estimator]:
    """Return the five linear and three tree-based candidate estimators, simplest first."""
    return linear_models(problem) | {
        "tree": DecisionTree(**problem.params, seed=seed),
        "forest": RandomForest(**problem.params, seed=seed),
        "boosting": GradientBoosting(**problem.params, seed=seed),
    }


def score_predictions(
    df: DataFrame, actual: str, predicted: str, n_features: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute regression metrics and ``n_rows``, the count of rows with both values present."""
    y_true, y_pred = number(actual), number(predicted)
    n_rows = count(y_true - y_pred).alias("n_rows")
    return df.groupBy(*by).agg(n_rows, *regression_metrics(y_true, y_pred, n_features))


def with_residuals(df: DataFrame, target: str) -> DataFrame:
    """Add a ``residual`` column: the target minus the prediction."""
    return df.withColumn("residual", number(target) - col(PREDICTION_COL))


def holdout_predictions(
    df: DataFrame,
    problem: ProblemSpec,
    estimator: Estimator,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Fit on a random training split and return all rows with ``split`` and ``prediction``."""
    split_df = with_split(df, problem.key, test_share, seed=seed)
    return predict(
        fit_if_possible(estimator, split_df.filter(col(SPLIT) == TRAIN)), split_df
    )


def cross_val_predictions(
    df: DataFrame,
    problem: ProblemSpec,
    estimator: Estimator,
    folds: int = NUM_FOLDS,
    repeats: int = 1,
    seed: int = SEED,
) -> DataFrame:
    """Return an out-of-fold prediction for each row and ``repeat_no``.

    ``fold_r2`` is the R2 of the row's ``fold``, and ``mean_r2`` the unweighted mean over all folds.
    """
    plan = resampling.shuffled_folds(df, problem.key, folds, repeats, seed)
    predictions = predict_trials(plan, problem, {"only": estimator})
    scores = score_predictions(
        predictions, problem.target, PREDICTION_COL, len(problem.features), ["trial_no"]
    )
    r2 = dict(scores.select("trial_no", "r2").dropna().collect())
    mean_r2 = fmean(r2.values()) if len(r2) == len(plan.trials) else None
    trials_df = small_table(
        df.sparkSession,
        [
            (trial_no, *trial.labels, r2.get(trial_no))
            for trial_no, trial in enumerate(plan.trials)
        ],
        ", ".join(["trial_no int", *plan.label_fields, "fold_r2 double"]),
    )
    joined_df = predictions.join(broadcast(trials_df), "trial_no").drop(
        "trial_no", "model"
    )
    return joined_df.withColumn("mean_r2", double(mean_r2))


def _mean_r2(condition: Column) -> Column:
    """Return the unweighted mean R2 of the matching trials, or null if any has a null R2."""
    r2 = when(condition, col("r2"))
    return when(count(r2) == count_if(condition), avg(r2))


def best_name(scores: DataFrame, metric: str, places: int) -> str:
    """Return the best model's name. The metric is rounded so near ties favour the simpler model."""
    rounded = round_half_even(col(metric), places)
    [best] = best_row(
        scores, -rounded if metric in ERROR_METRICS else rounded, "model_no"
    ).collect()
    return best.model


def compare_on_holdout(
    df: DataFrame,
    problem: ProblemSpec,
    models: Mapping[str, Estimator],
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
    metric: str = "r2",
    places: int = 2,
) -> ModelComparison:
    """Score all models on one random holdout set and select the best by the rounded ``metric``."""
    plan = resampling.holdout(df, problem.key, test_share, seed)
    result = evaluate(plan, problem, models, keep=plan.trials[0].train)
    best = best_name(result.scores, metric, places)
    scores = round_numbers(result.scores, places).withColumn(
        "is_best", col("model") == best
    )
    return ModelComparison(
        scores, best, result.models[best], plan.rows.drop(*plan.schemes)
    )


def compare_models(
    df: DataFrame,
    problem: ProblemSpec,
    models: Mapping[str, Estimator],
    test_share: float = TEST_FRACTION,
    folds: int = NUM_FOLDS,
    repeats: int = NUM_REPEATS,
    seed: int = SEED,
    metric: str = "r2",
    places: int = 2,
    parallelism: int | None = None,
) -> ModelComparison:
    """Compare models like ``compare_on_holdout``, adding ``kfold_r2`` and ``repeated_r2``.

    ``kfold_r2`` is the mean R2 over the first repeat's folds, and ``repeated_r2`` over all repeats.
    If the holdout is the size of a fold, the first repeat's first fold is reused to save a fit.
    """
    plan = resampling.shuffled_folds(df, problem.key, folds, repeats, seed)
    holdout_trial = plan.trials[0]
    if to_exact_fraction(test_share) * folds != 1:
        holdout_plan = resampling.holdout(plan.rows, problem.key, test_share, seed)
        holdout_trial = replace(holdout_plan.trials[0], labels=(repeats, 0))
        plan = replace(
            plan, rows=holdout_plan.rows, trials=[*plan.trials, holdout_trial]
        )
    result = evaluate(
        plan, problem, models, keep=holdout_trial.train, parallelism=parallelism
    )

    repeat_no = col("repeat_no")
    is_holdout = (repeat_no == holdout_trial.labels[0]) & (col("fold") == 0)
    scores = result.scores.groupBy("model_no", "model").agg(
        *[
            F.max(when(is_holdout, col(name))).alias(name)
            for name in ("n_test", *METRICS)
        ],
        _mean_r2(repeat_no == 0).alias("kfold_r2"),
        _mean_r2(repeat_no < repeats).alias("repeated_r2"),
    )
    best = best_name(scores, metric, places)
    scores = round_numbers(scores, places).withColumn("is_best", col("model") == best)
    split_col = when(expr(holdout_trial.test.condition), TEST).otherwise(TRAIN)
    split_df = plan.rows.withColumn(SPLIT, split_col).drop(*plan.schemes)
    return ModelComparison(
        scores.orderBy("model_no"), best, result.models[best], split_df
    )


def learning_curve(
    df: DataFrame,
    problem: ProblemSpec,
    estimator: Estimator,
    folds: int = NUM_FOLDS,
    shares: Sequence[float] = LEARNING_CURVE_FRACTIONS,
    parallelism: int | None = None,
) -> DataFrame:
    """Return the training and validation R2 for each training size, averaged over folds."""
    plan = resampling.learning_curve_splits(df, problem.key, folds, shares)
    result = evaluate(
        plan,
        problem,
        {"only": estimator},
        score_constant=False,
        parallelism=parallelism,
    )
    is_held_out = col("held_out")
    return (
        result.scores.groupBy("size_no", "train_size")
        .agg(
            _mean_r2(~is_held_out).alias("train_r2"),
            _mean_r2(is_held_out).alias("valid_r2"),
        )
        .orderBy("size_no")
    )
