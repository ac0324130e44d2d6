"""Fit and score multiple models across resampling trials with as few passes as possible.

All linear models share one pass for fitting and one for scoring, regardless of the number of
trials. Other estimators are fitted once per distinct training set, and those fits run concurrently.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.ml import Estimator, Transformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, col, count, expr, lit, posexplode

from tablewright.errors import NoRowsError
from tablewright.functions.metrics import METRICS, regression_metrics
from tablewright.functions.names import quoted
from tablewright.functions.numeric import double, number
from tablewright.ml.base import PREDICTION_COL
from tablewright.ml.cross_products import compute_cross_products
from tablewright.ml.linear import LeastSquares, weighted_sum
from tablewright.ml.resampling import ResamplingPlan, Subset
from tablewright.ml.trees import (
    RandomForest,
    max_concurrent_fits,
    predict_by_bin_combination,
    shared_layout,
)
from tablewright.operators.columns import ROW_NO, select_columns
from tablewright.session import run_concurrently, small_table, union_all


@dataclass(frozen=True)
class ProblemSpec:
    """The feature, target and row key columns of a regression problem."""

    features: Sequence[str]
    target: str
    key: str = ROW_NO

    @property
    def columns(self) -> list[str]:
        return [self.key, *self.features, self.target]

    @property
    def params(self) -> dict:
        """Keyword arguments that configure any regressor in this package for the problem."""
        return {"inputCols": list(self.features), "labelCol": self.target}

    def complete_rows(self, df: DataFrame) -> DataFrame:
        """Select the problem's columns and drop rows with missing values."""
        return select_columns(df, self.columns).dropna(
            subset=list(map(quoted, self.columns))
        )


@dataclass(frozen=True)
class EvaluationResult:
    """The ``scores``, with one row per model and trial, and the retained ``models`` by name."""

    scores: DataFrame
    models: dict[str, Transformer | None]


@dataclass(frozen=True)
class _FitResults:
    """Fitted models keyed by name and training set (None for an empty set), with predictions."""

    models: dict[tuple[str, Subset], Transformer | None]
    predictions: DataFrame


def fit_if_possible(estimator: Estimator, train_df: DataFrame) -> Transformer | None:
    """Fit the estimator, or return None if there are no usable training rows."""
    try:
        return estimator.fit(train_df)
    except NoRowsError:
        return None


def predict(model: Transformer | None, df: DataFrame) -> DataFrame:
    """Add the model's ``prediction`` column, which is null if there is no model."""
    return (
        predict_by_bin_combination(model, df)
        if model
        else df.withColumn(PREDICTION_COL, double(None))
    )


def prepare_training_rows(
    models: Mapping[str, Estimator], df: DataFrame, problem: ProblemSpec
) -> AbstractContextManager[DataFrame]:
    """Return a context manager for ``df``, using ``shared_layout`` if any model is a forest."""
    if any(isinstance(model, RandomForest) for model in models.values()):
        return shared_layout(df, problem.features, problem.target)
    return nullcontext(df)


def predict_trials(
    plan: ResamplingPlan, problem: ProblemSpec, models: Mapping[str, Estimator]
) -> DataFrame:
    """Return one ``prediction`` per test row, ``model`` and ``trial_no``."""
    return union_all(
        result.predictions
        for result in _run_tasks(plan, _build_fit_tasks(plan, problem, models))
    )


def evaluate(
    plan: ResamplingPlan,
    problem: ProblemSpec,
    models: Mapping[str, Estimator],
    keep: Subset | None = None,
    score_constant: bool = True,
    parallelism: int | None = None,
) -> EvaluationResult:
    """Compute all regression metrics for every model in every trial.

    A model is released as soon as it is scored, unless it was trained on the subset ``keep``.
    Adjusted R2 uses the problem's feature count, even for models that expand the features.
    """
    actual = number(problem.target)
    n_features = len(problem.features)
    metrics = regression_metrics(
        actual, col(PREDICTION_COL), n_features, score_constant
    )

    def fit_and_score(task: Callable[[], _FitResults]) -> tuple[dict, dict]:
        result = task()
        rows = (
            result.predictions.groupBy("model", "trial_no")
            .agg(count("*"), *metrics)
            .collect()
        )
        return (
            {
                (name, trial_no): metric_values
                for name, trial_no, *metric_values in rows
            },
            {
                name: model
                for (name, train), model in result.models.items()
                if train == keep
            },
        )

    scores, retained_models = {}, {}
    with prepare_training_rows(models, plan.rows, problem) as shared_df:
        plan = replace(plan, rows=shared_df)
        tasks = [
            partial(fit_and_score, task)
            for task in _build_fit_tasks(plan, problem, models)
        ]
        for task_scores, task_models in _run_tasks(plan, tasks, parallelism):
            scores |= task_scores
            retained_models |= task_models

    default_scores = [0, *[None for _ in METRICS]]
    rows = [
        (model_no, name, *trial.labels, *scores.get((name, trial_no), default_scores))
        for model_no, name in enumerate(models, start=1)
        for trial_no, trial in enumerate(plan.trials)
    ]
    fields = ["model_no int", "model string", *plan.label_fields, "n_test long"]
    schema = ", ".join([*fields, *[f"{metric} double" for metric in METRICS]])
    return EvaluationResult(
        small_table(plan.rows.sparkSession, rows, schema), retained_models
    )


def _run_tasks(
    plan: ResamplingPlan, tasks: Sequence[Callable], parallelism: int | None = None
) -> list:
    limit = parallelism or (max_concurrent_fits(plan.rows) if len(tasks) > 1 else 1)
    return run_concurrently(plan.rows.sparkSession, *tasks, limit=limit)


def _build_fit_tasks(
    plan: ResamplingPlan, problem: ProblemSpec, models: Mapping[str, Estimator]
) -> list[Callable[[], _FitResults]]:
    linear_models = {
        name: model
        for name, model in models.items()
        if isinstance(model, LeastSquares) and not model.get("dummies")
    }
    tasks = (
        [partial(_fit_linear, plan, problem, linear_models)] if linear_models else []
    )
    for train in dict.fromkeys(trial.train for trial in plan.trials):
        for name, estimator in models.items():
            if name not in linear_models:
                tasks.append(partial(_fit_one, plan, problem, name, estimator, train))
    return tasks


def _explode_by_scheme(plan: ResamplingPlan, df: DataFrame) -> DataFrame:
    """Emit each row once per ``_scheme``, with the ``_part`` it is assigned to in that scheme."""
    return df.select("*", posexplode(array(*plan.schemes)).alias("_scheme", "_part"))


def _subset_keys(plan: ResamplingPlan, subset: Subset) -> list[tuple[int, int]]:
    """Return the (``_scheme``, ``_part``) keys that make up the subset."""
    return [(plan.schemes.index(subset.scheme), part) for part in subset.parts]


def _explode_by_trial(
    plan: ResamplingPlan, df: DataFrame, test_sets: Mapping[int, Subset]
) -> DataFrame:
    """Emit each row once per ``trial_no`` whose test set contains it."""
    # Safe to broadcast: one row per trial and part, regardless of the input size.
    test_parts_df = small_table(
        df.sparkSession,
        [
            (trial_no, *key)
            for trial_no, test in test_sets.items()
            for key in _subset_keys(plan, test)
        ],
        "trial_no int, _scheme int, _part int",
    )
    return _explode_by_scheme(plan, df).join(
        broadcast(test_parts_df), ["_scheme", "_part"]
    )


def _fit_one(
    plan: ResamplingPlan,
    problem: ProblemSpec,
    name: str,
    estimator: Estimator,
    train: Subset,
) -> _FitResults:
    model = fit_if_possible(estimator, plan.rows.filter(train.condition))
    test_sets = {
        i: trial.test for i, trial in enumerate(plan.trials) if trial.train == train
    }
    test_df = plan.rows.filter(
        " OR ".join(test.condition for test in test_sets.values())
    )
    predictions = _explode_by_trial(
        plan, predict(model, test_df), test_sets
    ).withColumn("model", lit(name))
    return _FitResults(
        {(name, train): model}, _select_prediction_columns(predictions, problem)
    )


def _fit_linear(
    plan: ResamplingPlan, problem: ProblemSpec, models: Mapping[str, LeastSquares]
) -> _FitResults:
    terms = {
        name: term for model in models.values() for name, term in model.terms().items()
    }
    values = [*terms.values(), number(problem.target)]
    products_by_part = compute_cross_products(
        _explode_by_scheme(plan, plan.rows), values, ["_scheme", "_part"]
    )

    def solve(model: LeastSquares, train: Subset) -> Transformer | None:
        products = [
            products_by_part[key]
            for key in _subset_keys(plan, train)
            if key in products_by_part
        ]
        column_indices = [*map(list(terms).index, model.term_names()), len(terms)]
        return (
            model.solve(reduce(operator.add, products).select(column_indices))
            if products
            else None
        )

    train_sets = {trial.train for trial in plan.trials}
    fitted_models = {
        (name, train): solve(models[name], train)
        for name in models
        for train in train_sets
    }

    def get_coefficients(model: Transformer | None) -> list[float] | None:
        if model is None:
            return None
        return [
            model.get("intercept"),
            *[model.get("slopes").get(name, 0.0) for name in terms],
        ]

    # Safe to broadcast: one row per model and trial, regardless of the input size.
    coefficients_df = small_table(
        plan.rows.sparkSession,
        [
            (trial_no, name, get_coefficients(fitted_models[name, trial.train]))
            for name in models
            for trial_no, trial in enumerate(plan.trials)
        ],
        "trial_no int, model string, _weights array<double>",
    )
    test_df = _explode_by_trial(
        plan, plan.rows, {i: trial.test for i, trial in enumerate(plan.trials)}
    )
    intercept, *slopes = [expr(f"_weights[{index}]") for index in range(len(terms) + 1)]
    predictions = test_df.join(broadcast(coefficients_df), "trial_no").withColumn(
        PREDICTION_COL, weighted_sum(list(terms.values()), slopes) + intercept
    )
    return _FitResults(fitted_models, _select_prediction_columns(predictions, problem))


def _select_prediction_columns(df: DataFrame, problem: ProblemSpec) -> DataFrame:
    return select_columns(
        df, [problem.key, problem.target, "model", "trial_no", PREDICTION_COL]
    )
