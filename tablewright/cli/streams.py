"""Streaming commands that watch a directory: CSV for ``stream-load-csv``, Parquet otherwise."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewright.cli.arguments import Args, Commands, parse_job_settings
from tablewright.plans.statistics_report import ReportSettings
from tablewright.sources.batch_tables import AppendOnlyTable, SnapshotTable, UpsertTable
from tablewright.sources.inputs import stream_file_paths, read_stream
from tablewright.sources.outputs import OutputFolder, load_model
from tablewright.streaming import ingest, monitors, scoring


def _read_input_stream(spark: SparkSession, args: Args) -> DataFrame:
    return read_stream(spark, args.input, args.schema, args.max_bytes)


def _run_load_csv(spark: SparkSession, args: Args) -> DataFrame:
    """Ingest incoming CSV files into a typed table and quarantine malformed lines."""
    sink = AppendOnlyTable(OutputFolder(spark, args.output), args.name)
    paths_df = stream_file_paths(spark, args.input, args.max_bytes)
    schema = StructType.fromDDL(args.schema)
    ingest.ingest_csv_files(paths_df, schema, sink, args.interval).awaitTermination()
    return sink.read()


def _run_distinct(spark: SparkSession, args: Args) -> DataFrame:
    """Deduplicate incoming rows and append them to a table."""
    sink = AppendOnlyTable(OutputFolder(spark, args.output), args.name)
    ingest.deduplicate_stream(
        _read_input_stream(spark, args), sink, args.interval
    ).awaitTermination()
    return sink.read()


def _run_missing(spark: SparkSession, args: Args) -> DataFrame:
    """Maintain a running report of missing values per column."""
    sink = SnapshotTable(OutputFolder(spark, args.output), args.name)
    monitors.track_missing(
        _read_input_stream(spark, args), sink, args.interval
    ).awaitTermination()
    return sink.read()


def _run_counts(spark: SparkSession, args: Args) -> DataFrame:
    """Maintain a table of running value counts."""
    sink = UpsertTable(OutputFolder(spark, args.output), args.name, monitors.VALUE_KEYS)
    stream_df = _read_input_stream(spark, args)
    monitors.track_value_counts(
        stream_df, args.columns, sink, args.interval
    ).awaitTermination()
    return sink.read()


def _run_statistics(spark: SparkSession, args: Args) -> DataFrame:
    """Maintain running summary statistics, correlations and probabilities for a score column."""
    sink = SnapshotTable(OutputFolder(spark, args.output), args.name)
    stream_df = _read_input_stream(spark, args)
    settings = parse_job_settings(ReportSettings, args.settings)
    monitors.track_statistics(
        stream_df, sink, settings, args.interval
    ).awaitTermination()
    return sink.read()


def _run_apply(spark: SparkSession, args: Args) -> DataFrame:
    """Apply a saved model to incoming rows and append the results to a table."""
    sink = AppendOnlyTable(OutputFolder(spark, args.output), args.name)
    stream_df = _read_input_stream(spark, args)
    model_loader = partial(load_model, spark, args.model)
    scoring.apply_model(
        stream_df, model_loader, sink, interval=args.interval
    ).awaitTermination()
    return sink.read()


_STREAM_OPTIONS = (
    "input",
    "--output",
    "--name",
    "--schema",
    "--interval",
    "--max-bytes",
)
COMMANDS: Commands = {
    "stream-load-csv": (_run_load_csv, _STREAM_OPTIONS),
    "stream-distinct": (_run_distinct, _STREAM_OPTIONS),
    "stream-missing": (_run_missing, _STREAM_OPTIONS),
    "stream-counts": (_run_counts, (*_STREAM_OPTIONS, "--columns")),
    "stream-statistics": (_run_statistics, (*_STREAM_OPTIONS, "--settings")),
    "stream-apply": (_run_apply, (*_STREAM_OPTIONS, "--model")),
}
