"""Apply a fitted model to streaming data."""

from collections.abc import Callable, Sequence

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tablewright.operators.columns import select_columns
from tablewright.sources.batch_tables import AppendOnlyTable
from tablewright.streaming.runner import start_stream

MODEL = "model"


def apply_model(
    df: DataFrame,
    fit_model: Callable[[], Transformer],
    table: AppendOnlyTable,
    output_cols: Sequence[str] | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Transform incoming rows with a model and append them, optionally selecting ``output_cols``.

    ``fit_model`` is called only on the first run. The model is saved alongside the table and
    reloaded on every restart, so that all rows in the table are transformed by the same model.
    """
    output = table.output
    if not output.is_complete(MODEL):
        output.write_model(MODEL, fit_model())
    transformed = output.read_model(MODEL).transform(df)
    if output_cols:
        transformed = select_columns(transformed, output_cols)
    return start_stream(transformed, table.write, output, interval=interval)
