"""Report the distribution, correlations, probabilities and outliers of a score column."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_if, expr, lit, stddev_samp, var_samp

from tablewright.functions.aggregates import pearson, fraction_where
from tablewright.functions.names import column
from tablewright.functions.numeric import double, number
from tablewright.operators.charts import box_plot_stats, histogram, scatter_points
from tablewright.operators.columns import nan_to_null, require_columns, select_columns
from tablewright.operators.frequencies import modes
from tablewright.operators.outliers import (
    iqr_outliers,
    is_iqr_outlier,
    is_z_outlier,
    with_z_scores,
    z_outliers,
)
from tablewright.operators.quantiles import quartiles
from tablewright.operators.statistics import moments
from tablewright.session import run_concurrently
from tablewright.sources.outputs import OutputFolder

EXAM_CORRELATES = {
    "corr_hours": "study_hours",
    "corr_attendance": "attendance",
    "corr_assignment": "assignment_score",
}
# Thresholds for a passing score, a top score, and long daily study hours.
EXAM_EVENTS = {
    "p_pass": "exam_score >= 50",
    "p_top": "exam_score >= 80",
    "p_long_study": "study_hours > 5",
}


@dataclass(frozen=True)
class ReportSettings:
    """Settings for the statistics report.

    Attributes:
        correlates: Columns to correlate with the score, keyed by metric name.
        events: SQL predicates, keyed by metric name. Each is reported as a fraction of all rows.
        scatter_x: The column to plot the score against.
    """

    key: str = "student_id"
    score: str = "exam_score"
    correlates: Mapping[str, str] = field(default_factory=EXAM_CORRELATES.copy)
    events: Mapping[str, str] = field(default_factory=EXAM_EVENTS.copy)
    scatter_x: str = "assignment_score"


def streaming_aggregates(settings: ReportSettings) -> dict[str, Column]:
    """Return the aggregates that need only fixed-size state and so also work on a stream."""
    score = number(settings.score)
    return {
        "n_rows": count("*"),
        "mean_score": avg(score),
        "variance_score": var_samp(score),
        "stddev_score": stddev_samp(score),
        "min_score": F.min(column(settings.score)),
        "max_score": F.max(column(settings.score)),
        **{
            name: pearson(number(other_col), score)
            for name, other_col in settings.correlates.items()
        },
        **{
            name: fraction_where(expr(condition))
            for name, condition in settings.events.items()
        },
    }


def report_statistics(
    raw: DataFrame, output: OutputFolder, settings: ReportSettings = ReportSettings()
) -> DataFrame:
    """Write and return the one-row ``summary``, computed over all rows without cleaning them.

    Also writes ``z_scores``, ``z_outliers``, ``iqr_outliers``, and the chart tables
    ``histogram``, ``box_plot`` and ``scatter``.
    """
    score_col = settings.score
    require_columns(
        raw,
        [settings.key, score_col, settings.scatter_x, *settings.correlates.values()],
    )
    df = nan_to_null(raw)
    stat_tasks = [
        partial(stat_fn, df, [score_col]) for stat_fn in (moments, quartiles, modes)
    ]
    score_moments, score_quartiles, mode = [
        stats[score_col] for stats in run_concurrently(output.spark, *stat_tasks)
    ]

    lower_fence, upper_fence = score_quartiles.fences
    metrics = streaming_aggregates(settings) | {
        "median_score": double(score_quartiles.median),
        "mode_score": lit(mode).cast(df.schema[score_col].dataType),
        "q1": double(score_quartiles.q1),
        "q3": double(score_quartiles.q3),
        "lower_fence": double(lower_fence),
        "upper_fence": double(upper_fence),
        "n_z_outliers": count_if(is_z_outlier(score_col, score_moments)),
        "n_iqr_outliers": count_if(is_iqr_outlier(score_col, score_quartiles)),
    }
    column_order = [
        *(
            "n_rows",
            "mean_score",
            "median_score",
            "mode_score",
            "variance_score",
            "stddev_score",
        ),
        *("min_score", "max_score", "q1", "q3", "lower_fence", "upper_fence"),
        *settings.correlates,
        *settings.events,
        *("n_z_outliers", "n_iqr_outliers"),
    ]
    tables = {
        "summary": df.agg(*[metrics[name].alias(name) for name in column_order]),
        "z_scores": with_z_scores(
            select_columns(df, [settings.key, score_col]), score_col, score_moments
        ),
        "z_outliers": z_outliers(df, score_col, known=score_moments),
        "iqr_outliers": iqr_outliers(df, score_col, known=score_quartiles),
        "histogram": histogram(df, score_col, known=score_moments),
        "box_plot": box_plot_stats(df, {score_col: score_quartiles}),
        "scatter": scatter_points(df, settings.scatter_x, score_col),
    }
    return output.write_csvs(tables)["summary"]
