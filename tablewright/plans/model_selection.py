"""Train regressors on a raw mixed-type table and save the best as an end-to-end pipeline."""

from dataclasses import dataclass
from functools import partial

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, posexplode

from tablewright.functions.names import column
from tablewright.functions.numeric import double, number
from tablewright.ml.base import PREDICTION_COL
from tablewright.ml.dummies import AutoEncoder
from tablewright.ml.imputers import FillModel
from tablewright.ml.linear import LeastSquares
from tablewright.ml.selection import best_name, score_predictions
from tablewright.ml.trees import (
    DecisionTree,
    GradientBoosting,
    RandomForest,
    max_concurrent_fits,
    predict_by_bin_combination,
)
from tablewright.operators.columns import (
    resolve_key,
    apply_key,
    numeric_columns,
    require_columns,
    select_columns,
)
from tablewright.operators.duplicates import materialize_distinct
from tablewright.operators.outliers import trim_outliers
from tablewright.operators.splits import (
    SEED,
    SPLIT,
    TEST,
    TEST_FRACTION,
    TRAIN,
    VALID,
    VALID_FRACTION,
    with_split,
)
from tablewright.operators.tidy import keep_non_negative
from tablewright.plans.cleaning import build_cleaning_pipeline
from tablewright.plans.preprocessing import DUMMIES
from tablewright.session import run_concurrently
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.scratch import temporary_tables


@dataclass(frozen=True)
class SelectionSettings:
    """Target and split settings. The key is inferred by ``resolve_key`` if omitted."""

    target: str = "price"
    key: str | None = None
    test_share: float = TEST_FRACTION
    valid_share: float = VALID_FRACTION
    seed: int = SEED
    places: int = 2


def select_model(
    raw: DataFrame,
    output: OutputFolder,
    settings: SelectionSettings = SelectionSettings(),
) -> DataFrame:
    """Preprocess and split the data, fit four regressors, and select the best by validation R2.

    Writes the ``predictions``, each model's validation R2 as ``validation``, and a pipeline of the
    cleaning stages, encoder and best model as ``model``. R2 is rounded before comparison so that
    near ties favor the simpler model. Returns the predictions with ``best_model`` and ``test_r2``.
    """
    target = settings.target
    require_columns(raw, [target])
    key = resolve_key(raw, settings.key, target)
    with temporary_tables() as store:
        distinct_df = materialize_distinct(
            apply_key(raw, key).filter(number(target).isNotNull()), store
        )
        cleaner = _fit_cleaning_pipeline(distinct_df, key, target)
        numeric_cols = numeric_columns(distinct_df, [key])
        non_negative_df = keep_non_negative(
            cleaner.transform(distinct_df), numeric_cols
        )
        trimmed_df = store(trim_outliers(non_negative_df, numeric_cols))

        df = with_split(
            trimmed_df, key, settings.test_share, settings.valid_share, settings.seed
        )
        is_train = col(SPLIT) == TRAIN
        encoder = AutoEncoder(
            binaryCodes=False, excludeCols=[key, SPLIT], listCol=DUMMIES
        )
        encoder = encoder.fit(df.filter(is_train))
        df = encoder.transform(df)

        feature_cols = [name for name in numeric_cols if name != target]
        candidates = _build_candidate_models(
            feature_cols, list(encoder.dummy_columns), settings
        )
        fit_tasks = [
            partial(estimator.fit, df.filter(is_train))
            for estimator in candidates.values()
        ]
        fitted_models = run_concurrently(
            output.spark, *fit_tasks, limit=max_concurrent_fits(trimmed_df)
        )
        models = dict(zip(candidates, fitted_models))
        predictions = _predict(df, models, [key, target, SPLIT])
        predictions = output.write_table("predictions", predictions)

        metrics_df = store(_compute_metrics(predictions, list(models), target))
        validation_df = metrics_df.filter(col(SPLIT) == VALID).select(
            "model_no", "model", "n_rows", "r2"
        )
        output.write_csv("validation", validation_df)
        best_model_name = (
            "linear"
            if validation_df.isEmpty()
            else best_name(validation_df, "r2", settings.places)
        )
        test_metrics = metrics_df.filter(
            (col(SPLIT) == TEST) & (col("model") == best_model_name)
        ).first()

    output.write_model(
        "model", PipelineModel([*cleaner.stages, encoder, models[best_model_name]])
    )
    test_r2 = double(test_metrics.r2 if test_metrics else None)
    return predictions.withColumns(
        {"best_model": lit(best_model_name), "test_r2": test_r2}
    )


def _fit_cleaning_pipeline(rows: DataFrame, key: str, target: str) -> PipelineModel:
    """Fit imputation and normalization. The target is not imputed, as new data may lack it."""
    imputer, normalizer = build_cleaning_pipeline([key]).fit(rows).stages
    medians = {
        name: median
        for name, median in imputer.get("medians").items()
        if name != target
    }
    return PipelineModel(
        [FillModel(medians=medians, modes=imputer.get("modes")), normalizer]
    )


def _build_candidate_models(
    numeric_cols: list[str], dummies: list[str], settings: SelectionSettings
) -> dict[str, Estimator]:
    target = settings.target
    tree_params = {
        "inputCols": [*numeric_cols, *dummies],
        "labelCol": target,
        "seed": settings.seed,
    }
    linear = LeastSquares(
        inputCols=numeric_cols, dummies=dummies, listCol=DUMMIES, labelCol=target
    )
    return {
        "linear": linear,
        "tree": DecisionTree(**tree_params),
        "forest": RandomForest(**tree_params),
        "boosting": GradientBoosting(**tree_params),
    }


def _predict(
    rows: DataFrame, models: dict[str, Transformer], passthrough_cols: list[str]
) -> DataFrame:
    for name, model in models.items():
        rows = predict_by_bin_combination(model, rows).withColumnRenamed(
            PREDICTION_COL, f"{name}_{PREDICTION_COL}"
        )
    return select_columns(
        rows, [*passthrough_cols, *[f"{name}_{PREDICTION_COL}" for name in models]]
    )


def _compute_metrics(
    predictions: DataFrame, model_names: list[str], target: str
) -> DataFrame:
    """Compute metrics per model and split in a single pass."""
    prediction_array = array(*[f"{name}_{PREDICTION_COL}" for name in model_names])
    exploded_df = predictions.select(
        SPLIT, column(target).alias("actual"), posexplode(prediction_array)
    )
    metrics_df = score_predictions(
        exploded_df, "actual", "col", n_features=0, by=[SPLIT, "pos"]
    )
    return metrics_df.withColumns(
        {"model_no": col("pos") + 1, "model": lit(model_names)[col("pos")]}
    )
