"""Audit CSV lines, infer their schema and convert them to typed rows."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    min_by,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tablewright.errors import BadValueError, TooManyValuesError
from tablewright.functions.csv_fields import (
    try_cast_text,
    field_text,
    is_integer,
    is_number,
)

# The reason a line is rejected regardless of column types, or null if it is well formed.
_REJECT_REASON_SQL = """CASE WHEN fields IS NULL THEN 'broken quoting'
                 WHEN size(fields) > size(header) THEN 'more fields than the header' END"""

# Candidate types for schema inference, ordered from narrowest to widest.
_INFERRED_TYPES = {"bigint": LongType(), "double": DoubleType(), "string": StringType()}

_LINE_KEY = ("file_id", "line_no")

# Guards against headerless files, each of which would add new column names.
MAX_COLUMNS = 20_000


def audit_files(
    lines: DataFrame, group_cols: Sequence[str] = ("file_name",)
) -> DataFrame:
    """Count each file's columns and its complete, short, too long and malformed data lines."""
    extra_field_count = size("fields") - size("header")
    is_data = col("line_no") > 1
    is_parsed = is_data & col("fields").isNotNull()
    return lines.groupBy("file_id", *group_cols).agg(
        F.max(size("header")).alias("n_columns"),
        count_if(is_data).alias("n_lines"),
        count_if(is_parsed & (extra_field_count == 0)).alias("n_complete"),
        count_if(is_parsed & (extra_field_count < 0)).alias("n_short"),
        count_if(is_parsed & (extra_field_count > 0)).alias("n_too_long"),
        count_if(is_data & col("fields").isNull()).alias("n_broken"),
    )


def explode_cells(lines: DataFrame) -> DataFrame:
    """Explode accepted lines to one row per field, with ``position``, ``column_name`` and ``text``.

    ``text`` is null for a missing value. Each header produces one null cell per column name, so
    that columns without any data are included.
    """
    fields_sql = "if(line_no = 1, array_repeat('', size(header)), fields)"
    return (
        lines.filter(f"line_no = 1 OR {_REJECT_REASON_SQL} IS NULL")
        .selectExpr("*", f"posexplode({fields_sql}) AS (position, field)")
        .withColumn("column_name", expr("header[position]"))
        .filter("column_name IS NOT NULL")
        .withColumn("text", field_text(col("field")))
    )


def infer_types(cells: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Infer the narrowest ``data_type`` for each column in the output of ``explode_cells``.

    There is no sampling, so a single value can widen the type. All-null columns default to double.
    """
    text = col("text")
    type_index = (
        when(text.isNull(), None).when(is_integer(text), 0).when(is_number(text), 1)
    )
    widest_type_index = coalesce(F.max(type_index.otherwise(2)), lit(1))
    return cells.groupBy(*group_cols, "column_name").agg(
        lit(list(_INFERRED_TYPES))[widest_type_index].alias("data_type"),
        count(text).alias("n_values"),
        count_if(expr("line_no > 1 AND position = 0")).alias("n_lines_begun"),
        F.min("file_id").alias("first_file"),
        min_by("position", "file_id").alias("position"),
    )


def column_report(lines: DataFrame, dataset_col: str = "dataset") -> DataFrame:
    """Report the inferred type and the non-null and missing counts per dataset and column."""
    # Each accepted line has exactly one first field, so their sum is the dataset's line count.
    n_lines = F.sum("n_lines_begun").over(Window.partitionBy(dataset_col))
    return infer_types(explode_cells(lines), [dataset_col]).select(
        dataset_col,
        "column_name",
        "data_type",
        "n_values",
        (n_lines - col("n_values")).alias("n_missing"),
    )


def infer_schema(cells: DataFrame, max_columns: int = MAX_COLUMNS) -> StructType:
    """Infer a schema from the output of ``explode_cells``, ordering columns by first appearance."""
    column_types = (
        infer_types(cells).orderBy("first_file", "position").take(max_columns + 1)
    )
    if len(column_types) > max_columns:
        raise TooManyValuesError(
            f"The files name over {max_columns} columns; do all have headers?"
        )
    return StructType(
        [StructField(r.column_name, _INFERRED_TYPES[r.data_type]) for r in column_types]
    )


def find_non_numeric_cells(
    lines: DataFrame, text_columns: Collection[str], strict: bool = False
) -> DataFrame:
    """Return the non-numeric cells outside ``text_columns``, with their values in ``bad_text``.

    In strict mode, raise ``BadValueError`` for the first such cell.
    """
    numeric_cells = explode_cells(lines).filter(
        ~col("column_name").isin(list(text_columns))
    )
    invalid_cells = numeric_cells.filter(~is_number(col("text"))).withColumnRenamed(
        "text", "bad_text"
    )
    invalid_cells = invalid_cells.drop("header", "line", "fields", "position", "field")
    if strict and (first := invalid_cells.orderBy(*_LINE_KEY, "column_name").first()):
        raise BadValueError(
            f"Column {first.column_name} holds {first.bad_text!r}, which is not a number "
            f"({first.file_name}, line {first.line_no})"
        )
    return invalid_cells


def convert_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Convert each data line to a typed ``record``, or a rejection ``reason`` and the raw ``line``.

    Columns outside the schema are ignored, and columns missing from a file or line are null.
    Materialize the result before filtering it, or Spark will convert each line twice.
    """
    return convert_fields(
        lines.filter("line_no > 1"), schema, ["file_id", "file_name", "line_no"]
    )


def convert_fields(
    lines: DataFrame, schema: StructType, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Like ``convert_lines``, but needs no line numbers and preserves ``passthrough_cols``."""
    # Iterating with a higher-order function keeps the generated code small enough to compile.
    column_names = lit(schema.names)
    reordered = transform(column_names, lambda name: get("fields", _header_index(name)))
    aligned_fields = when(col("header") == column_names, col("fields")).otherwise(
        reordered
    )
    values = []
    reject_reasons = [expr(_REJECT_REASON_SQL)]
    for position, field in enumerate(schema):
        text = get("texts", position)
        values.append(try_cast_text(text, field.dataType).alias(field.name))
        if not isinstance(field.dataType, StringType):
            cast_failed = text.isNotNull() & col("record")[field.name].isNull()
            reject_reasons.append(
                when(
                    cast_failed,
                    f"{field.name} is not a {field.dataType.simpleString()}",
                )
            )

    return (
        lines.withColumn("texts", transform(aligned_fields, field_text))
        .withColumn("record", struct(*values))
        .withColumn("reason", coalesce(*reject_reasons))
        .selectExpr(
            *passthrough_cols,
            "reason",
            "if(reason IS NULL, NULL, line) AS line",
            "if(reason IS NULL, record, NULL) AS record",
        )
    )


def _header_index(name: Column) -> Column:
    return (array_position("header", name) - 1).cast("int")


def accepted_rows(converted_lines: DataFrame) -> DataFrame:
    """Return the typed rows from ``convert_lines``, with their file ID and line number."""
    return converted_lines.filter("reason IS NULL").select(*_LINE_KEY, "record.*")


def rejected_lines(converted_lines: DataFrame) -> DataFrame:
    """Return the lines that ``convert_lines`` rejected, to be quarantined."""
    return converted_lines.filter("reason IS NOT NULL").drop("record")
