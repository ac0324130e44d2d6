"""Incrementally load batches into a table without introducing duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tablewright.sources.batch_tables import BATCH_NO, AppendOnlyTable
from tablewright.sources.outputs import OutputFolder


def merge_delivery(
    initial_df: DataFrame, batch_df: DataFrame, name: str, output: OutputFolder
) -> DataFrame:
    """Insert new rows from ``batch_df`` into table ``name``, initialized from ``initial_df``.

    Rows are matched on all columns, so an updated row is appended alongside its earlier version.
    The merge is idempotent and safe to rerun after an interruption. Returns the table with an
    ``is_new`` flag marking rows added after the initial load.
    """
    table = AppendOnlyTable(output, name)
    if not table.batches():
        table.insert_missing(initial_df)
    table.insert_missing(batch_df)
    return table.read().withColumn("is_new", col(BATCH_NO) > 0).drop(BATCH_NO)
