"""Structured Streaming jobs. Each processes all available input and returns the result."""

from pyspark.ml import Pipeline, Transformer
from pyspark.sql import DataFrame, SparkSession

from tablewright.ml.base import PREDICTION_COL
from tablewright.ml.preprocessors import (
    build_label_encoding_pipeline,
    build_scaling_pipeline,
)
from tablewright.plans.statistics_report import EXAM_EVENTS, ReportSettings
from tablewright.queries.regression import build_score_estimator
from tablewright.queries.tables import (
    CSV_FILES,
    EXAMS,
    LATE_PASSENGERS,
    PASSENGER_KEY,
    PASSENGERS,
    SCORE,
    data_schema,
    load_distinct_passengers,
    load_stream,
    load_clean_study_records,
)
from tablewright.sources.batch_tables import (
    BATCH_NO,
    AppendOnlyTable,
    SnapshotTable,
    UpsertTable,
)
from tablewright.sources.inputs import MAX_BATCH_BYTES
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.scratch import released
from tablewright.streaming import ingest, monitors, scoring


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the exam CSV files into a typed table, quarantining malformed lines."""
    table = AppendOnlyTable(
        OutputFolder.at(spark, output_dir, "stream_csv_ingest"), "exams"
    )
    files = load_stream(spark, data_dir, CSV_FILES).filter("dataset = 'exams'")
    ingest.ingest_csv(files, data_schema(EXAMS), table).awaitTermination()
    return table.read().drop(BATCH_NO)


def stream_drop_duplicates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Deduplicate the stream of late-arriving passenger rows."""
    table = AppendOnlyTable(
        OutputFolder.at(spark, output_dir, "stream_drop_duplicates"), "passengers"
    )
    stream = load_stream(spark, data_dir, LATE_PASSENGERS, max_bytes)
    ingest.deduplicate_stream(stream, table).awaitTermination()
    return table.read().drop(BATCH_NO)


def stream_missing_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count missing values per column in the passenger stream."""
    report = SnapshotTable(
        OutputFolder.at(spark, output_dir, "stream_missing_counts"), "report"
    )
    monitors.track_missing(
        load_stream(spark, data_dir, PASSENGERS), report
    ).awaitTermination()
    return report.read()


def stream_value_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Upsert running counts of each label, port and ticket value in the passenger stream."""
    output = OutputFolder.at(spark, output_dir, "stream_value_counts")
    table = UpsertTable(output, "value_counts", monitors.VALUE_KEYS)
    stream = load_stream(spark, data_dir, PASSENGERS, max_bytes)
    columns = ["survived", "embarked", "ticket"]
    monitors.track_value_counts(stream, columns, table).awaitTermination()
    return table.read()


def stream_exam_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one row of summary statistics for the stream of exam results."""
    report = SnapshotTable(
        OutputFolder.at(spark, output_dir, "stream_exam_statistics"), "report"
    )
    settings = ReportSettings(correlates={"corr_hours": "study_hours"})
    monitors.track_statistics(
        load_stream(spark, data_dir, EXAMS), report, settings
    ).awaitTermination()
    score_cols = [
        f"{stat}_score" for stat in ("mean", "median", "mode", "stddev", "min", "max")
    ]
    return report.read().select(
        "n_rows", *score_cols, *settings.correlates, *EXAM_EVENTS
    )


def stream_preprocess_passengers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute, scale and encode late passengers with a pipeline fitted on the existing ones."""
    numeric_cols = ["age", "fare"]
    categorical_cols = ["sex", "embarked"]

    def fit_pipeline() -> Transformer:
        sub_pipelines = [
            build_scaling_pipeline(numeric_cols, "_scaled"),
            build_label_encoding_pipeline(categorical_cols, "_slot"),
        ]
        pipeline = Pipeline(
            stages=[
                stage
                for sub_pipeline in sub_pipelines
                for stage in sub_pipeline.getStages()
            ]
        )
        with released(
            load_distinct_passengers(spark, data_dir, numeric_cols + categorical_cols)
        ) as train_df:
            return pipeline.fit(train_df)

    output = OutputFolder.at(spark, output_dir, "stream_preprocess_passengers")
    table = AppendOnlyTable(output, "features")
    stream = load_stream(spark, data_dir, LATE_PASSENGERS)
    output_cols = [
        PASSENGER_KEY,
        "age_scaled",
        "fare_scaled",
        "sex_slot",
        "embarked_slot",
    ]
    scoring.apply_model(stream, fit_pipeline, table, output_cols).awaitTermination()
    return table.read().drop(BATCH_NO)


def stream_score_students(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict scores for the exam stream with a linear model fitted on the study records."""

    def fit_model() -> Transformer:
        return build_score_estimator("linear").fit(
            load_clean_study_records(spark, data_dir)
        )

    table = AppendOnlyTable(
        OutputFolder.at(spark, output_dir, "stream_score_students"), "predictions"
    )
    output_cols = ["student_id", SCORE, PREDICTION_COL]
    scoring.apply_model(
        load_stream(spark, data_dir, EXAMS), fit_model, table, output_cols
    ).awaitTermination()
    return table.read().drop(BATCH_NO)
