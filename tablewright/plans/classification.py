"""Prepare a cleaned table and scaled, stratified train/test sets from labelled passenger data."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tablewright.functions.names import quoted
from tablewright.ml.imputers import MedianImputer, ModeImputer
from tablewright.ml.scalers import StandardScaler
from tablewright.ml.vocabulary import LabelEncoder
from tablewright.operators.columns import (
    drop_columns,
    apply_key,
    numeric_columns,
    require_columns,
)
from tablewright.operators.duplicates import deduplicate
from tablewright.operators.features import with_family_size, with_is_alone, with_title
from tablewright.operators.frequencies import value_counts
from tablewright.operators.profile import quality_report
from tablewright.operators.splits import (
    SEED,
    SPLIT,
    TEST_FRACTION,
    TRAIN,
    with_stratified_split,
)
from tablewright.operators.statistics import describe
from tablewright.plans.exports import build_train_test_datasets
from tablewright.session import run_concurrently
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.scratch import materialize
from tablewright.task_sizes import bounded_tasks


@dataclass(frozen=True)
class ClassificationSettings:
    """Input column roles and train/test split settings.

    Attributes:
        median_sources: Maps a column to the source column whose median imputes its missing values.
        encoded: String columns to label-encode, in addition to the derived title.
        scaled: Columns to standardize, in addition to the derived family size.
    """

    key: str = "passenger_id"
    label: str = "survived"
    name: str = "full_name"
    relatives: Sequence[str] = ("sibsp", "parch")
    median_filled: Sequence[str] = ("age", "fare")
    median_sources: Mapping[str, str] = field(default_factory=dict)
    mode_filled: Sequence[str] = ("embarked",)
    dropped: Sequence[str] = ("ticket", "cabin")
    encoded: Sequence[str] = ("sex", "embarked")
    scaled: Sequence[str] = ("age", "fare")
    test_share: float = TEST_FRACTION
    seed: int = SEED

    @property
    def columns(self) -> list[str]:
        """The required input columns."""
        impute_cols = (
            *self.median_filled,
            *self.median_sources.values(),
            *self.mode_filled,
        )
        processed_cols = (
            *self.relatives,
            *impute_cols,
            *self.dropped,
            *self.encoded,
            *self.scaled,
        )
        return list(dict.fromkeys([self.key, self.label, self.name, *processed_cols]))


def prepare_classification(
    raw: DataFrame,
    output: OutputFolder,
    settings: ClassificationSettings = ClassificationSettings(),
) -> DataFrame:
    """Deduplicate, derive features, impute, encode, split, and scale using training set statistics.

    Writes the unscaled ``cleaned`` table, ``X_train``, ``X_test``, ``y_train`` and ``y_test``, and
    the reports ``quality``, ``numeric_summary``, ``value_counts`` (of label and title) and
    ``split_counts``. Returns the cleaned rows with their ``split`` and ``_scaled`` columns.
    """
    require_columns(raw, settings.columns)
    raw = apply_key(raw, settings.key)
    features_df = with_is_alone(with_family_size(deduplicate(raw), *settings.relatives))
    features_df = with_title(features_df, settings.name)
    # Deduplication is the only full-row shuffle. Drop the long string columns before materializing.
    with bounded_tasks(raw):
        rows = materialize(
            drop_columns(features_df, [settings.name, *settings.dropped])
        )

    prepared_df, _ = run_concurrently(
        output.spark,
        partial(_write_datasets, rows, output, settings),
        partial(_write_reports, raw, rows, output, settings),
    )
    return prepared_df


def _write_reports(
    raw: DataFrame,
    rows: DataFrame,
    output: OutputFolder,
    settings: ClassificationSettings,
) -> None:
    reports = {
        "quality": quality_report(raw, n_distinct=rows.count()),
        "numeric_summary": describe(raw, numeric_columns(raw, [settings.key])),
        "value_counts": value_counts(raw, [settings.label]).union(
            value_counts(rows, ["title"])
        ),
    }
    output.write_csvs(reports)


def _write_datasets(
    rows: DataFrame, output: OutputFolder, settings: ClassificationSettings
) -> DataFrame:
    key, label = settings.key, settings.label
    median_imputer = MedianImputer(
        inputCols=settings.median_filled, sourceCols=settings.median_sources
    )
    categorical_pipeline = Pipeline(
        stages=[
            ModeImputer(inputCols=settings.mode_filled),
            LabelEncoder(inputCols=[*settings.encoded, "title"]),
        ]
    )
    split_df, imputer_model, categorical_model = run_concurrently(
        output.spark,
        partial(
            with_stratified_split,
            rows,
            key,
            label,
            settings.test_share,
            seed=settings.seed,
        ),
        partial(median_imputer.fit, rows),
        partial(categorical_pipeline.fit, rows),
    )
    imputed_df = imputer_model.transform(split_df)
    cleaned_df = categorical_model.transform(imputed_df)

    train_df = imputed_df.filter(col(SPLIT) == TRAIN)
    scaler = StandardScaler(inputCols=[*settings.scaled, "family_size"]).fit(train_df)
    class_counts_df = split_df.groupBy(SPLIT, quoted(label)).agg(
        count("*").alias("n_rows")
    )
    split_size = F.sum("n_rows").over(Window.partitionBy(SPLIT))
    output.write_csvs(
        {
            "cleaned": cleaned_df.drop(SPLIT),
            **build_train_test_datasets(scaler.transform(cleaned_df), key, label),
            "split_counts": class_counts_df.withColumn("n_split_rows", split_size),
        }
    )
    return scaler.transform(cleaned_df, {scaler.suffix: "_scaled"})
