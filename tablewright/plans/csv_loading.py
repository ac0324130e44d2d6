"""Load CSV files and quarantine malformed lines."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from tablewright.functions.names import quoted
from tablewright.operators.columns import ROW_NO
from tablewright.plans.cleaning import clean_table
from tablewright.session import run_concurrently
from tablewright.sources.csv_records import accepted_rows, convert_lines, rejected_lines
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.scratch import materialize, release


def load_csv(
    lines: DataFrame, schema: StructType, name: str, output: OutputFolder
) -> DataFrame:
    """Write and return the typed table ``name``. Rejected lines go to ``quarantine_<name>``."""
    parsed_df = materialize(convert_lines(lines, schema))
    result_df, _ = run_concurrently(
        output.spark,
        partial(output.write_table, name, accepted_rows(parsed_df)),
        partial(output.write_table, f"quarantine_{name}", rejected_lines(parsed_df)),
    )
    release(parsed_df)
    return result_df


def load_and_clean_csv(
    lines: DataFrame, schema: StructType, name: str, output: OutputFolder
) -> DataFrame:
    """Parse lines as in ``load_csv``, apply ``clean_table``, and write the CSV ``cleaned_<name>``.

    Deduplication keeps the first occurrence, ordered by file and line number.
    """
    parsed_df = materialize(convert_lines(lines, schema))
    data_cols = list(map(quoted, schema.names))
    valid_df = accepted_rows(parsed_df).select(
        struct("file_id", "line_no").alias(ROW_NO), *data_cols
    )
    cleaned_df, _ = run_concurrently(
        output.spark,
        partial(clean_table, valid_df),
        partial(output.write_table, f"quarantine_{name}", rejected_lines(parsed_df)),
    )
    release(parsed_df)
    result_df = cleaned_df.select(f"{ROW_NO}.*", *data_cols)
    output.write_csv(f"cleaned_{name}", result_df)
    return result_df
