"""Batch commands that run on tables or CSV files with headers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewright.cli.arguments import Args, Commands, Settings, parse_job_settings
from tablewright.operators.columns import (
    ROW_NO,
    apply_key,
    numeric_columns,
    infer_source_key,
    select_columns,
    source_columns,
)
from tablewright.operators.profile import preview, quality_report
from tablewright.operators.statistics import describe
from tablewright.plans.classification import (
    ClassificationSettings,
    prepare_classification,
)
from tablewright.plans.csv_loading import load_and_clean_csv, load_csv
from tablewright.plans.deliveries import merge_delivery
from tablewright.plans.exports import export_train_test
from tablewright.plans.model_selection import SelectionSettings, select_model
from tablewright.plans.preprocessing import PreprocessSettings, preprocess_all
from tablewright.plans.regression_study import StudySettings, run_study
from tablewright.plans.statistics_report import ReportSettings, report_statistics
from tablewright.sources.csv_lines import lines_of_folder
from tablewright.sources.csv_records import audit_files, explode_cells, infer_schema
from tablewright.sources.inputs import read_input
from tablewright.sources.outputs import OutputFolder, load_model
from tablewright.sources.scratch import temporary_tables


def _read_with_key(
    spark: SparkSession, args: Args, source: str | None = None
) -> tuple[DataFrame, str | None]:
    """Read the input, rename its columns, and return it with its key column name.

    The key comes from ``--key`` or is inferred from the source column names; otherwise it is None.
    """
    df = read_input(spark, source or args.input, args.schema, args.multiline)
    lowercase_map = {name: name.lower() for name in df.columns if args.lowercase}
    rename_map = {name: name for name in df.columns} | lowercase_map | dict(args.rename)
    key = vars(args).get("key") or rename_map.get(infer_source_key(df))
    return df.toDF(*map(rename_map.get, df.columns)), key


def _read(spark: SparkSession, args: Args, source: str | None = None) -> DataFrame:
    return _read_with_key(spark, args, source)[0]


def _build_settings(settings_cls: type[Settings], args: Args) -> Settings:
    return parse_job_settings(
        settings_cls, args.settings | ({"key": args.key} if args.key else {})
    )


def _run_preview(spark: SparkSession, args: Args) -> DataFrame:
    """Show a table's shape and its first five rows in key order."""
    df, key = _read_with_key(spark, args)
    key = key or infer_source_key(df) or df.columns[0]
    return preview(apply_key(df, key), key)


def _run_profile(spark: SparkSession, args: Args) -> DataFrame:
    """Show each column's type and missing values, plus summary statistics for numeric columns."""
    df = _read(spark, args)
    stats_df = describe(df, numeric_columns(df))
    return (
        quality_report(df).join(stats_df, "column_name", "left").orderBy("column_pos")
    )


def _run_classification(spark: SparkSession, args: Args) -> DataFrame:
    """Clean passenger data and write it along with scaled, stratified train and test sets."""
    settings = _build_settings(ClassificationSettings, args)
    return prepare_classification(
        _read(spark, args), OutputFolder(spark, args.output), settings
    )


def _run_statistics(spark: SparkSession, args: Args) -> DataFrame:
    """Report the distribution, correlations, probabilities and outliers of a score column."""
    settings = _build_settings(ReportSettings, args)
    return report_statistics(
        _read(spark, args), OutputFolder(spark, args.output), settings
    )


def _regression(spark: SparkSession, args: Args) -> DataFrame:
    """Compare eight regressors, save the best model, and write its diagnostics."""
    settings = _build_settings(StudySettings, args)
    return run_study(_read(spark, args), OutputFolder(spark, args.output), settings)


def _run_select_model(spark: SparkSession, args: Args) -> DataFrame:
    """Clean and encode a table, select the best of four regressors, and save the full pipeline."""
    df, key = _read_with_key(spark, args)
    settings = parse_job_settings(SelectionSettings, {"key": key} | args.settings)
    return select_model(df, OutputFolder(spark, args.output), settings)


def _run_preprocess(spark: SparkSession, args: Args) -> DataFrame:
    """Preprocess tables for modeling. Settings are keyed by table: {"homes": {"key": "id"}}."""
    tables, settings = {}, {}
    for name, source in args.inputs:
        tables[name], key = _read_with_key(spark, args, source)
        options = {"key": key, "list_dummies": args.list_dummies} | args.settings.get(
            name, {}
        )
        settings[name] = parse_job_settings(PreprocessSettings, options)
    return preprocess_all(tables, OutputFolder(spark, args.output), settings)


def _run_apply(spark: SparkSession, args: Args) -> DataFrame:
    """Apply a saved model to a table and write the result to the table NAME."""
    transformed_df = load_model(spark, args.model).transform(_read(spark, args))
    return OutputFolder(spark, args.output).write_table(args.name, transformed_df)


def _run_audit_csv(spark: SparkSession, args: Args) -> DataFrame:
    """Count each CSV file's lines that are valid, have too few or many fields, or are misquoted."""
    with temporary_tables() as materialize:
        audit_df = audit_files(lines_of_folder(spark, args.input, materialize))
        return OutputFolder(spark, args.output).write_csv("audit", audit_df)


def _run_load_csv(spark: SparkSession, args: Args) -> DataFrame:
    """Load CSV files into a typed table and quarantine malformed lines."""
    load_fn = load_and_clean_csv if args.clean else load_csv
    with temporary_tables() as materialize:
        lines_df = lines_of_folder(spark, args.input, materialize)
        schema = (
            StructType.fromDDL(args.schema)
            if args.schema
            else infer_schema(explode_cells(lines_df))
        )
        return load_fn(lines_df, schema, args.name, OutputFolder(spark, args.output))


def _run_export(spark: SparkSession, args: Args) -> DataFrame:
    """Export a table as CSV that round-trips losslessly."""
    df = _read(spark, args)
    export_df = select_columns(df, source_columns(df))
    return OutputFolder(spark, args.output).write_csv(args.name, export_df)


def _run_export_split(spark: SparkSession, args: Args) -> DataFrame:
    """Export a table's train and test features and targets, each with the key column."""
    df, key = _read_with_key(spark, args)
    return export_train_test(df, args.name, OutputFolder(spark, args.output), key)


def _run_append(spark: SparkSession, args: Args) -> DataFrame:
    """Append a delivery's new rows to the table NAME, which is initialized from the input."""
    initial_df = _read(spark, args).drop(ROW_NO)
    delivery_df = _read(spark, args, args.delivery).drop(ROW_NO)
    merged_df = merge_delivery(
        initial_df, delivery_df, args.name, OutputFolder(spark, args.output)
    )
    return merged_df.groupBy("is_new").count()


_READ_OPTIONS = ("--schema", "--multiline", "--rename", "--lowercase")
_JOB_OPTIONS = ("--output", "--key", "--settings", *_READ_OPTIONS)
COMMANDS: Commands = {
    "preview": (_run_preview, ("input", "--key", *_READ_OPTIONS)),
    "profile": (_run_profile, ("input", *_READ_OPTIONS)),
    "classification": (_run_classification, ("input", *_JOB_OPTIONS)),
    "statistics": (_run_statistics, ("input", *_JOB_OPTIONS)),
    "regression": (_regression, ("input", *_JOB_OPTIONS)),
    "select-model": (_run_select_model, ("input", *_JOB_OPTIONS)),
    "preprocess": (_run_preprocess, ("inputs", "--list-dummies", *_JOB_OPTIONS)),
    "apply": (_run_apply, ("input", "--model", "--output", "--name", *_READ_OPTIONS)),
    "audit-csv": (_run_audit_csv, ("input", "--output")),
    "load-csv": (_run_load_csv, ("input", "--output", "--name", "--schema", "--clean")),
    "export": (_run_export, ("input", "--output", "--name", *_READ_OPTIONS)),
    "export-split": (
        _run_export_split,
        ("input", "--output", "--name", "--key", *_READ_OPTIONS),
    ),
    "append": (
        _run_append,
        ("input", "delivery", "--output", "--name", *_READ_OPTIONS),
    ),
}
