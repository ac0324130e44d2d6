"""Read a job's input: a catalog table, a Parquet table or CSV files with headers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_intersect, col, explode, lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tablewright.errors import BadValueError, MissingColumnError
from tablewright.functions.csv_fields import split_raw_fields
from tablewright.operators.columns import (
    GENERATED_METADATA,
    ROW_NO,
    nan_to_null,
    select_columns,
)
from tablewright.sources.csv_lines import (
    with_columns_evaluated_once,
    file_headers,
    lines_of_folder,
    records_of_folder,
    scan_lines,
    with_headers,
    with_line_numbers,
)
from tablewright.sources.csv_records import (
    MAX_COLUMNS,
    explode_cells,
    convert_fields,
    convert_lines,
    infer_schema,
    rejected_lines,
)
from tablewright.sources.filesystem import Location
from tablewright.sources.scratch import Materializer, materialize, temporary_tables

CATALOG_PREFIX = "table:"
PARQUET_MAGIC = b"PAR1"

# CSV row numbers are line numbers offset by this amount for each preceding file.
ROWS_PER_FILE = 10**12
# Streams process a backlog in micro-batches of this input size, checkpointing after each one.
MAX_BATCH_BYTES = 64 * 2**30


def read_input(
    spark: SparkSession,
    source: str,
    schema: StructType | str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read ``table:NAME`` from the catalog, or a path as Parquet or CSV based on file contents.

    If ``schema`` is given, its columns are selected and cast, and a missing column raises an error.
    NaN is converted to null.
    """
    declared_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if source.startswith(CATALOG_PREFIX):
        df = spark.table(source.removeprefix(CATALOG_PREFIX))
    elif Location(spark, source).first_bytes(len(PARQUET_MAGIC)) == PARQUET_MAGIC:
        df = spark.read.parquet(source)
    else:
        return read_csv(spark, source, declared_schema, multiline)
    return nan_to_null(
        select_columns(df, declared_schema.names).to(declared_schema)
        if declared_schema
        else df
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multiline: bool = False,
    max_columns: int = MAX_COLUMNS,
) -> DataFrame:
    """Read CSV files using each file's own header, inferring the schema unless one is given.

    Adds a ``row_no`` that increases by file name and line, unless that column already exists. An
    invalid line raises an error; ``plans.csv_loading`` quarantines such lines instead.
    ``multiline`` allows line breaks in quoted fields but limits parallelism to one task per file.
    Only the typed rows stay materialized. With an explicit schema and without ``multiline``, lines
    are converted during the scan.
    """
    with temporary_tables() as store:
        if schema is not None and not multiline:
            converted = _scan_and_convert(spark, path, schema, store)
        else:
            lines = (records_of_folder if multiline else lines_of_folder)(
                spark, path, store
            )
            if schema is None:
                schema = infer_schema(explode_cells(lines), max_columns)
            else:
                _require_header_columns(lines.filter("line_no = 1"), schema, path)
            converted = materialize(convert_lines(lines, schema))

    if rejected := rejected_lines(converted).orderBy("file_id", "line_no").first():
        raise BadValueError(
            f"Cannot read line {rejected.line_no} of {rejected.file_name}: {rejected.reason}"
        )
    row_no = col("file_id") * ROWS_PER_FILE + col("line_no") - 1
    generated_cols = (
        []
        if ROW_NO in schema.names
        else [row_no.alias(ROW_NO, metadata=GENERATED_METADATA)]
    )
    return converted.select(*generated_cols, "record.*")


def _scan_and_convert(
    spark: SparkSession, path: str, schema: StructType, store: Materializer
) -> DataFrame:
    """Scan files into ``convert_lines`` output, dropping header and empty lines after numbering."""
    headers = file_headers(scan_lines(spark, path), store)
    _require_header_columns(headers, schema, path)
    lines = with_headers(scan_lines(spark, path), headers)
    lines = with_columns_evaluated_once(
        lines, {"fields": split_raw_fields(col("line"))}
    )
    passthrough_cols = [
        "file_id",
        "file_name",
        "block",
        "serial",
        "line = '' AS is_empty",
    ]
    numbered = with_line_numbers(
        materialize(convert_fields(lines, schema, passthrough_cols))
    )
    return numbered.filter("line_no > 1 AND NOT is_empty").drop("is_empty")


def _require_header_columns(headers: DataFrame, schema: StructType, path: str) -> None:
    matched_df = headers.select(explode(array_intersect("header", lit(schema.names))))
    present_cols = {name for (name,) in matched_df.distinct().collect()}
    if missing_cols := [name for name in schema.names if name not in present_cols]:
        raise MissingColumnError(f"No file at {path} has the columns {missing_cols}")


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream the Parquet files at a path. ``max_bytes`` limits the input size per micro-batch."""
    reader = spark.readStream.format("parquet").schema(schema)
    return nan_to_null(_load_file_stream(spark, reader, path, max_bytes))


def stream_file_paths(
    spark: SparkSession, path: str, max_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream the ``path`` of each incoming file without opening it."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    reader = spark.readStream.format("binaryFile").schema(schema)
    return _load_file_stream(spark, reader, path, max_bytes).select("path")


def _load_file_stream(
    spark: SparkSession, reader: DataStreamReader, path: str, max_bytes: int
) -> DataFrame:
    if Location(spark, path).is_file():
        # File streams only accept directories and globs, so express a single file as a glob.
        parent_dir, _, file_name = path.rpartition("/")
        path = f"{parent_dir or '.'}/{{{file_name}}}"
    return reader.load(path, maxBytesPerTrigger=max_bytes)
