"""Maintain running profiles and statistics for a stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, grouping, min_by, struct, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from tablewright.functions.names import column
from tablewright.functions.numeric import double
from tablewright.operators.columns import nan_to_null
from tablewright.operators.frequencies import present_values
from tablewright.operators.profile import missing_counts
from tablewright.operators.quantiles import medians
from tablewright.plans.statistics_report import ReportSettings, streaming_aggregates
from tablewright.sources.batch_tables import SnapshotTable, UpsertTable
from tablewright.streaming.runner import cached, start_stream

VALUE_KEYS = ("column_name", "value_text")


def track_missing(
    df: DataFrame, report: SnapshotTable, interval: str | None = None
) -> StreamingQuery:
    """Write the cumulative missing-value count for each column after every micro-batch."""
    return start_stream(
        missing_counts(df), report.write, report.output, "complete", interval
    )


def track_value_counts(
    df: DataFrame, columns: list[str], table: UpsertTable, interval: str | None = None
) -> StreamingQuery:
    """Upsert each micro-batch's updated value counts into a table keyed by ``VALUE_KEYS``."""
    counts = present_values(df, columns).drop("sort_key")
    return start_stream(counts, table.write, table.output, "update", interval)


def track_statistics(
    df: DataFrame,
    report: SnapshotTable,
    settings: ReportSettings = ReportSettings(),
    interval: str | None = None,
) -> StreamingQuery:
    """Write the score's running aggregates, exact median and mode after every micro-batch.

    The state is a rollup by score. The grand total row holds the running aggregates, and the
    per-score rows hold the frequencies used for the median and mode. State size grows with the
    number of distinct scores, not the number of rows.
    """
    aggregates = streaming_aggregates(settings)
    by_score = (
        nan_to_null(df).withColumn("_score", column(settings.score)).rollup("_score")
    )
    state = by_score.agg(
        grouping("_score").alias("_is_total"),
        *[agg_expr.alias(name) for name, agg_expr in aggregates.items()],
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            [median] = medians(batch, ["_score"], weight=col("n_rows")).values()
            totals = {
                name: F.max(when(col("_is_total") == 1, col(name)))
                for name in aggregates
            }
            mode_sort_key = when(
                col("_score").isNotNull(), struct(-col("n_rows"), "_score")
            )
            totals |= {
                "n_rows": zeroifnull(totals["n_rows"]),
                "median_score": double(median),
                "mode_score": min_by("_score", mode_sort_key),
            }
            summary = batch.agg(*[total.alias(name) for name, total in totals.items()])
            report.write(summary, batch_id)

    return start_stream(state, write_batch, report.output, "complete", interval)
