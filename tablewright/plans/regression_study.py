"""Compare regressors by holdout and cross-validation, select the best, and write diagnostics."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tablewright.errors import NoRowsError
from tablewright.ml.evaluation import ProblemSpec, prepare_training_rows
from tablewright.ml.selection import (
    ModelComparison,
    compare_models,
    learning_curve,
    standard_models,
    with_residuals,
)
from tablewright.ml.trees import PREPARED_COL
from tablewright.operators.charts import scatter_points
from tablewright.operators.columns import ROW_NO, require_columns
from tablewright.operators.duplicates import materialize_distinct
from tablewright.operators.profile import missing_counts
from tablewright.operators.splits import (
    NUM_FOLDS,
    NUM_REPEATS,
    SEED,
    SPLIT,
    TEST,
    TEST_FRACTION,
)
from tablewright.operators.statistics import correlation_matrix
from tablewright.session import run_concurrently
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.scratch import temporary_tables


@dataclass(frozen=True)
class StudySettings:
    """Feature, target and evaluation settings for a regression study.

    Attributes:
        metric: The comparison table metric used to select the best model, after rounding.
        places: The number of decimal places in the comparison table.
        curve_model: The name of the model to compute the learning curve for.
    """

    features: Sequence[str] = ("study_hours", "attendance", "assignment_score")
    target: str = "exam_score"
    key: str = ROW_NO
    test_share: float = TEST_FRACTION
    folds: int = NUM_FOLDS
    repeats: int = NUM_REPEATS
    seed: int = SEED
    metric: str = "r2"
    places: int = 2
    curve_model: str = "forest"

    @property
    def problem(self) -> ProblemSpec:
        return ProblemSpec(self.features, self.target, self.key)


def run_study(
    raw: DataFrame,
    output: OutputFolder,
    settings: StudySettings = StudySettings(),
    models: Mapping[str, Estimator] | None = None,
) -> DataFrame:
    """Write and return the ``comparison`` of the models, by default the eight standard ones.

    All models use the same holdout set and folds, drawn from the deduplicated, complete rows.
    Also writes the ``best_model`` and its holdout ``residuals``, the first model's MAE as the
    ``baseline``, and ``learning_curve``, ``missing_values``, ``correlations`` and ``scatter``.
    """
    problem = settings.problem
    require_columns(raw, problem.columns)
    models = models or standard_models(problem, settings.seed)
    with temporary_tables() as store:
        distinct_df = materialize_distinct(raw, store)
        with prepare_training_rows(
            models, problem.complete_rows(distinct_df), problem
        ) as prepared_df:
            comparison, curve_df = _compute_comparison_and_curve(
                prepared_df, models, settings
            )
            if comparison.best_model is None:
                raise NoRowsError("There are too few complete rows to learn from")
            return _write_results(comparison, curve_df, distinct_df, problem, output)


def _write_results(
    comparison: ModelComparison,
    curve_df: DataFrame,
    distinct_df: DataFrame,
    problem: ProblemSpec,
    output: OutputFolder,
) -> DataFrame:
    test_df = comparison.rows.filter(col(SPLIT) == TEST).drop(SPLIT, PREPARED_COL)
    tables = {
        "comparison": comparison.table,
        "baseline": comparison.table.filter("model_no = 1").select("model", "mae"),
        "residuals": with_residuals(
            comparison.best_model.transform(test_df), problem.target
        ),
        "learning_curve": curve_df,
        "missing_values": missing_counts(distinct_df),
        "correlations": correlation_matrix(distinct_df, problem.features),
        "scatter": scatter_points(distinct_df, problem.features[0], problem.target),
    }
    written, _ = run_concurrently(
        output.spark,
        partial(output.write_csvs, tables),
        partial(output.write_model, "best_model", comparison.best_model),
    )
    return written["comparison"]


def _compute_comparison_and_curve(
    df: DataFrame, models: Mapping[str, Estimator], settings: StudySettings
) -> tuple[ModelComparison, DataFrame]:
    """Run the comparison and learning curve sequentially, so each gets full fit concurrency."""
    comparison = compare_models(
        df,
        settings.problem,
        models,
        test_share=settings.test_share,
        folds=settings.folds,
        repeats=settings.repeats,
        seed=settings.seed,
        metric=settings.metric,
        places=settings.places,
    )
    curve_df = learning_curve(
        df, settings.problem, models[settings.curve_model], settings.folds
    )
    return comparison, curve_df
