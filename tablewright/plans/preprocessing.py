"""Preprocess any flat table for model training, based on its column types."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, to_json

from tablewright.ml.dummies import AutoEncoder, AutoEncoderModel
from tablewright.ml.transforms import FEATURE_INPUTS, FeaturePipeline, Rounder
from tablewright.operators.columns import (
    DEFAULT_TARGETS,
    resolve_key,
    resolve_target,
    apply_key,
    numeric_columns,
)
from tablewright.operators.duplicates import materialize_distinct
from tablewright.operators.outliers import trim_outliers
from tablewright.operators.profile import missing_counts, quality_report
from tablewright.operators.splits import (
    SEED,
    SPLIT,
    TEST,
    TEST_FRACTION,
    TRAIN,
    VALID,
    VALID_FRACTION,
    with_split,
    with_stratified_split,
)
from tablewright.operators.tidy import keep_non_negative
from tablewright.plans.cleaning import build_cleaning_pipeline
from tablewright.session import run_concurrently, small_table
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.scratch import materialize, release

DUMMIES = "dummies"

_SUMMARY_SCHEMA = (
    "dataset string, n_raw long, n_distinct long, n_filled long, n_non_negative long, n_kept long, "
    "n_binary long, n_dummies long, target_name string, n_train long, n_valid long, n_test long"
)


@dataclass(frozen=True)
class PreprocessSettings:
    """Settings for preprocessing a table.

    Attributes:
        key: The column that identifies a row. Inferred by ``resolve_key`` if omitted.
        targets: Candidate target columns, in order of precedence.
        class_targets: Targets that are class labels and therefore use a stratified split.
        split_first: Fit encoding and scaling on the training set only, exclude the target from
            both, and save the model. Use this to avoid leaking test data into those steps.
        list_dummies: Write a list of each row's active dummies instead of one column per dummy.
            Use this for high-cardinality text such as names, where cardinality grows with the table.
        feature_inputs: The input columns of each derived feature, used if present in the table.
    """

    key: str | None = None
    targets: Sequence[str] = DEFAULT_TARGETS
    class_targets: Sequence[str] = ("survived",)
    split_first: bool = False
    list_dummies: bool = False
    feature_inputs: Mapping[str, Sequence[str]] = field(
        default_factory=FEATURE_INPUTS.copy
    )
    test_share: float = TEST_FRACTION
    valid_share: float = VALID_FRACTION
    seed: int = SEED


@dataclass(frozen=True)
class PreprocessResult:
    """Preprocessing output. ``rows`` includes a ``dummies`` column listing the active dummies."""

    rows: DataFrame
    target: str
    encoder: AutoEncoderModel


@dataclass(frozen=True)
class _IntermediateFrames:
    """Stage outputs. ``distinct`` and ``kept`` are materialized; the result depends on ``kept``."""

    distinct: DataFrame
    non_negative: DataFrame
    kept: DataFrame


def preprocess(
    raw: DataFrame,
    name: str,
    output: OutputFolder,
    settings: PreprocessSettings = PreprocessSettings(),
) -> PreprocessResult:
    """Clean, trim outliers, round, encode, scale, derive features and split.

    Writes ``cleaned_<name>`` and the input's data quality report, ``quality_<name>``. With
    ``split_first``, also saves ``model_<name>``, which applies the same transformations to new
    raw data without dropping rows.
    """
    result, stages = _run_preprocessing(raw, name, output, settings)
    release(stages.distinct)
    return result


def _run_preprocessing(
    raw: DataFrame, name: str, output: OutputFolder, settings: PreprocessSettings
) -> tuple[PreprocessResult, _IntermediateFrames]:
    target = resolve_target(raw, settings.targets)
    key = resolve_key(raw, settings.key, target)
    raw = apply_key(raw, key)

    # Deduplication is the only full-row shuffle. Later steps scan a subset of the columns.
    distinct_df = materialize_distinct(raw)
    cleaner, _ = run_concurrently(
        output.spark,
        lambda: build_cleaning_pipeline([key]).fit(distinct_df),
        lambda: output.write_csv(
            f"quality_{name}", quality_report(raw, distinct_df.count())
        ),
    )
    numeric_cols = numeric_columns(raw, [key])
    rounder = Rounder(excludeCols=[key])
    non_negative_df = keep_non_negative(cleaner.transform(distinct_df), numeric_cols)
    trimmed_df = materialize(
        rounder.transform(trim_outliers(non_negative_df, numeric_cols))
    )

    split_df, pipeline_model = _split_and_fit(trimmed_df, key, target, settings)
    encoder, feature_model = pipeline_model.stages
    result_df = pipeline_model.transform(split_df)
    write_tasks = [
        partial(
            output.write_csv, f"cleaned_{name}", _flatten_for_csv(result_df, encoder)
        )
    ]
    if settings.split_first:
        model = PipelineModel(
            [*cleaner.stages, rounder, encoder, *feature_model.stages]
        )
        write_tasks.append(partial(output.write_model, f"model_{name}", model))
    run_concurrently(output.spark, *write_tasks)
    return PreprocessResult(result_df, target, encoder), _IntermediateFrames(
        distinct_df, non_negative_df, trimmed_df
    )


def _split_and_fit(
    df: DataFrame, key: str, target: str, settings: PreprocessSettings
) -> tuple[DataFrame, PipelineModel]:
    """Assign splits and fit encoding and scaling, on the training set only if ``split_first``."""
    split_args = (settings.test_share, settings.valid_share, settings.seed)
    if target in settings.class_targets:
        assign_splits = partial(with_stratified_split, df, key, target, *split_args)
    else:
        assign_splits = partial(with_split, df, key, *split_args)

    excluded_cols = [key, SPLIT, target] if settings.split_first else [key]
    encoder = AutoEncoder(
        excludeCols=excluded_cols,
        dummyColumns=not settings.list_dummies,
        listCol=DUMMIES,
        expectUnseen=settings.split_first,
    )
    feature_pipeline = FeaturePipeline(
        excludeCols=excluded_cols, featureInputs=dict(settings.feature_inputs)
    )
    pipeline = Pipeline(stages=[encoder, feature_pipeline])

    if settings.split_first:
        split_df = assign_splits()
        return split_df, pipeline.fit(split_df.filter(col(SPLIT) == TRAIN))
    split_df, pipeline_model = run_concurrently(
        df.sparkSession, assign_splits, partial(pipeline.fit, df)
    )
    return split_df, pipeline_model


def _flatten_for_csv(df: DataFrame, encoder: AutoEncoderModel) -> DataFrame:
    """Drop the ``dummies`` array if dummy columns exist; otherwise serialize it as JSON."""
    if encoder.has_dummy_columns:
        return df.drop(DUMMIES)
    return df.withColumn(DUMMIES, to_json(DUMMIES))


def preprocess_all(
    tables: Mapping[str, DataFrame],
    output: OutputFolder,
    settings: Mapping[str, PreprocessSettings] | None = None,
) -> DataFrame:
    """Preprocess tables concurrently. Writes and returns ``account``, one summary row per table."""

    def process_table(name: str, raw: DataFrame) -> tuple:
        result, stages = _run_preprocessing(
            raw, name, output, (settings or {}).get(name, PreprocessSettings())
        )
        summary = _build_summary_row(raw, result, stages)
        release(stages.distinct, stages.kept)
        return name, *summary

    summary_rows = run_concurrently(
        output.spark, *[partial(process_table, *item) for item in tables.items()]
    )
    return output.write_csv(
        "account", small_table(output.spark, summary_rows, _SUMMARY_SCHEMA)
    )


def _build_summary_row(
    raw: DataFrame, result: PreprocessResult, stages: _IntermediateFrames
) -> tuple:
    """Return the values for all ``_SUMMARY_SCHEMA`` fields after ``dataset``."""
    *stage_counts, counts_by_split, n_dummies = run_concurrently(
        raw.sparkSession,
        raw.count,
        stages.distinct.count,
        lambda: sum(row.n_missing for row in missing_counts(stages.distinct).collect()),
        stages.non_negative.count,
        lambda: dict(result.rows.groupBy(SPLIT).count().collect()),
        lambda: result.encoder.count_dummies(stages.kept),
    )
    split_counts = [counts_by_split.get(split, 0) for split in (TRAIN, VALID, TEST)]
    n_binary = len(result.encoder.get("binary"))
    return (
        *stage_counts,
        sum(split_counts),
        n_binary,
        n_dummies,
        result.target,
        *split_counts,
    )
