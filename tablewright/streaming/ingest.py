"""Streaming CSV ingestion and row deduplication."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tablewright.functions.names import quoted
from tablewright.operators.columns import nan_to_null
from tablewright.sources.batch_tables import AppendOnlyTable
from tablewright.sources.csv_lines import lines_of_folder, explode_lines
from tablewright.sources.csv_records import accepted_rows, convert_lines, rejected_lines
from tablewright.sources.scratch import temporary_tables
from tablewright.streaming.runner import cached, start_stream


def ingest_csv(
    files: DataFrame,
    schema: StructType,
    table: AppendOnlyTable,
    interval: str | None = None,
) -> StreamingQuery:
    """Append typed rows from incoming files to the table and quarantine the rejected lines.

    ``files`` has one row per file, with ``file_id``, ``file_name`` and ``csv_text``. There is no
    watermark, so late-arriving files are never dropped.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _write_converted(batch, table, batch_id)

    converted = convert_lines(explode_lines(files), schema)
    return start_stream(converted, write_batch, table.output, interval=interval)


def ingest_csv_files(
    paths: DataFrame,
    schema: StructType,
    table: AppendOnlyTable,
    interval: str | None = None,
) -> StreamingQuery:
    """Like ``ingest_csv``, but takes a stream of file paths and supports files of any size.

    The files in each micro-batch are read in blocks. ``file_id`` is a hash of the file name.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Collecting is safe because Spark already holds the batch's file list on the driver.
        escaped_paths = [
            re.sub(r"[][*?{}\\]", r"\\\g<0>", path) for (path,) in batch.collect()
        ]
        with temporary_tables() as store:
            lines = lines_of_folder(table.output.spark, escaped_paths, store)
            lines = lines.withColumn("file_id", xxhash64("file_name"))
            _write_converted(convert_lines(lines, schema), table, batch_id)

    return start_stream(paths, write_batch, table.output, interval=interval)


def _write_converted(
    converted: DataFrame, table: AppendOnlyTable, batch_id: int
) -> None:
    quarantine = AppendOnlyTable(table.output, f"quarantine_{table.name}")
    with cached(converted):
        quarantine.write(rejected_lines(converted), batch_id)
        table.write(accepted_rows(converted), batch_id)


def deduplicate_stream(
    df: DataFrame, table: AppendOnlyTable, interval: str | None = None
) -> StreamingQuery:
    """Append each distinct row to the table once, no matter how late its duplicates arrive.

    A streaming ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas
    partial aggregation combines them before the shuffle. The state holds the timestamps of the
    first and last batch that contained each row, and a row is new while the two are equal.
    """
    timestamped = nan_to_null(df).withColumn("_batch_time", current_timestamp())
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    new_rows = (
        timestamped.groupBy(*map(quoted, df.columns))
        .agg(is_new)
        .filter("_is_new")
        .drop("_is_new")
    )
    return start_stream(new_rows, table.write, table.output, "update", interval)
