"""Read CSV files into a DataFrame of lines, the starting point for every CSV job.

The DataFrame has one row per header and per non-empty data line:

- ``file_id`` and ``file_name`` identify the file;
- ``header`` holds the file's column names, so files may reorder or omit columns. For duplicate
  names, the first occurrence is kept and the rest are null;
- ``line_no`` starts at 1 for the header and counts empty lines;
- ``line`` is the raw text, and ``fields`` holds its fields, or null if the quoting is malformed.

Fields cannot span lines, which allows a large file to be split across tasks.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
)

from tablewright.functions.csv_fields import (
    nullify_duplicate_names,
    parse_header,
    split_raw_fields,
    quote_field,
)
from tablewright.functions.names import column
from tablewright.operators.ranking import with_global_position
from tablewright.sources.scratch import Materializer, materialize

# Files that arrive as a single string are distributed across tasks in chunks of this many lines.
CHUNK_LINES = 2_000
STRIPE_BYTES = 128 * 2**20
STRIPE_RECORDS = 2**20


def with_columns_evaluated_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add expensive columns via a generator so that filter pushdown cannot re-evaluate them."""
    record = struct(*[value.alias(name) for name, value in columns.items()])
    return df.select("*", inline(array(record)))


def explode_lines(files: DataFrame, text_col: str = "csv_text") -> DataFrame:
    """Explode a DataFrame with one file per row into lines, preserving its other columns."""
    passthrough_cols = [name for name in files.columns if name != text_col]
    split_df = with_columns_evaluated_once(
        files, {"lines": split(coalesce(text_col, lit("")), r"\r?\n", -1)}
    )
    split_df = split_df.withColumn("names", parse_header(col("lines")[0]))
    chunk_starts = sequence(lit(1), size("lines"), lit(CHUNK_LINES))
    chunked = split_df.select(
        *passthrough_cols,
        nullify_duplicate_names(col("names")).alias("header"),
        transform(
            chunk_starts, lambda start: F.slice("lines", start, CHUNK_LINES)
        ).alias("chunks"),
    )
    chunks = chunked.select(
        *passthrough_cols, "header", posexplode("chunks").alias("chunk_no", "chunk")
    )
    # Repartition so that one huge file cannot cause skew. The shuffle is far cheaper than parsing.
    lines = chunks.repartition("file_id", "chunk_no").select("*", posexplode("chunk"))
    line_no = col("chunk_no").cast("long") * CHUNK_LINES + col("pos") + 1
    return _with_fields(
        lines.select(
            *passthrough_cols,
            "header",
            line_no.alias("line_no"),
            col("col").alias("line"),
        )
    )


def lines_of_folder(
    spark: SparkSession, path: str | list[str], store: Materializer = materialize
) -> DataFrame:
    """Read the lines of the non-empty files at a path, assigning ``file_id`` from 0 in name order.

    Large files are split into blocks as usual. The raw lines are materialized before numbering.
    """
    lines = store(scan_lines(spark, path))
    numbered = with_line_numbers(with_headers(lines, file_headers(lines, store)), store)
    return _with_fields(
        numbered.select("file_id", "file_name", "header", "line_no", "line")
    )


def scan_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read each ``line`` with its ``block`` offset and a ``serial`` that increases per block."""
    return spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_size").alias("file_size"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("serial"),
        regexp_replace("value", r"\r\z", "").alias("line"),
    )


def file_headers(raw_lines: DataFrame, store: Materializer = materialize) -> DataFrame:
    """Return each file's ``file_id`` and ``header``, replicated per ``stripe`` to avoid join skew.

    The result is materialized so that Spark knows its size. If it fits within the broadcast
    threshold, the join does not shuffle the lines.
    """
    first_blocks = raw_lines.filter("block = 0").groupBy("file_name", "file_size")
    raw_headers = first_blocks.agg(
        parse_header(min_by("line", "serial")).alias("names")
    )
    headers = raw_headers.select(
        "file_name", "file_size", nullify_duplicate_names(col("names")).alias("header")
    )
    files = with_global_position(headers, [col("file_name")], "file_id", store=store)
    stripes = expr(f"explode(sequence(0, file_size div {STRIPE_BYTES}))")
    return store(files.withColumn("stripe", stripes).drop("file_size"))


def with_headers(raw_lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Join scanned lines with the output of ``file_headers``."""
    striped = raw_lines.withColumn("stripe", expr(f"block div {STRIPE_BYTES}"))
    return striped.join(headers, ["file_name", "stripe"])


def with_line_numbers(
    materialized_lines: DataFrame, store: Materializer = materialize
) -> DataFrame:
    """Add ``line_no``: the position within the block plus the line count of all preceding blocks.

    The input must have a row for every line and must be materialized, because a rescan may produce
    different block boundaries.
    """
    blocks = materialized_lines.groupBy("file_name", "block").agg(
        count("*").alias("size"), F.max("serial").alias("last_serial")
    )
    cumulative_lines = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offset = (cumulative_lines - col("last_serial")).alias("shift")
    joined = materialized_lines.join(
        store(blocks.select("file_name", "block", offset)), ["file_name", "block"]
    )
    return joined.withColumn("line_no", expr("serial + shift")).drop(
        "block", "serial", "shift"
    )


def records_of_folder(
    spark: SparkSession, path: str, store: Materializer = materialize
) -> DataFrame:
    """Like ``lines_of_folder``, but for files with line breaks in quoted fields.

    This uses Spark's multiline CSV parser, so each file is read by a single task, all files must
    have the same header, and ``line_no`` counts records.
    """
    reader = spark.read.options(
        header=True, escape='"', multiLine=True, enforceSchema=False
    )
    parsed = reader.csv(path, mode="FAILFAST", unescapedQuoteHandling="RAISE_ERROR")
    raw_records = parsed.select(
        col("_metadata.file_path").alias("file_name"),
        monotonically_increasing_id().alias("serial"),
        array(*[quote_field(column(name)) for name in parsed.columns]).alias("fields"),
    )
    records = store(raw_records).withColumn(
        "stripe", expr(f"serial div {STRIPE_RECORDS}")
    )
    file_offsets = records.groupBy("file_name").agg(
        F.min("serial").alias("first_serial"), collect_set("stripe").alias("stripes")
    )
    files = with_global_position(
        file_offsets, [col("file_name")], "file_id", store=store
    )
    files = files.withColumn("stripe", explode("stripes"))
    data_rows = records.join(files, ["file_name", "stripe"]).selectExpr(
        "file_id", "file_name", "serial - first_serial + 2 AS line_no", "fields"
    )
    header_row = spark.range(1).selectExpr("0L AS file_id", "1L AS line_no")
    return data_rows.unionByName(header_row, allowMissingColumns=True).withColumns(
        {"header": lit(parsed.columns), "line": array_join("fields", ",", "")}
    )


def _with_fields(lines: DataFrame) -> DataFrame:
    filtered_lines = lines.filter("line_no = 1 OR line != ''")
    return with_columns_evaluated_once(
        filtered_lines, {"fields": split_raw_fields(col("line"))}
    )
