"""Compute the data for histograms, box plots and scatter plots, for use with any plotting tool."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from tablewright.functions.numeric import (
    double,
    equal_width_edges,
    label_intervals,
    number,
)
from tablewright.operators.quantiles import Quartiles
from tablewright.operators.statistics import Moments, moments
from tablewright.session import small_table

_HISTOGRAM_SCHEMA = "bin_no int, lower_edge double, upper_edge double, n_values long"


def histogram(
    df: DataFrame, name: str, bins: int = 10, known: Moments | None = None
) -> DataFrame:
    """Count a column's values in equal-width bins, including empty bins.

    Bins are left-closed, and the last bin also includes its right edge. A constant column's range
    is widened by 0.5 on each side. Pass precomputed moments as ``known`` to avoid an extra scan.
    """
    spark = df.sparkSession
    stats = known or moments(df, [name])[name]
    if not stats.n_values:
        return small_table(spark, [], _HISTOGRAM_SCHEMA)
    margin = 0.5 if stats.minimum == stats.maximum else 0.0
    edges = equal_width_edges(stats.minimum - margin, stats.maximum + margin, bins)
    value = number(name)
    bin_numbers = range(1, bins + 1)
    grouped = df.filter(value.isNotNull()).groupBy(
        label_intervals(value, edges[1:-1], bin_numbers)
    )
    counts = dict(grouped.count().collect())
    rows = [
        (bin_no, edges[bin_no - 1], edges[bin_no], counts.get(bin_no, 0))
        for bin_no in bin_numbers
    ]
    return small_table(spark, rows, _HISTOGRAM_SCHEMA)


def box_plot_stats(
    df: DataFrame, column_quartiles: Mapping[str, Quartiles]
) -> DataFrame:
    """Compute each column's fences, whiskers and outlier counts from its quartiles.

    Each whisker extends to the most extreme value within its fence, but never ends inside the box.
    """

    def build_stats_struct(name: str, stats: Quartiles) -> Column:
        value = number(name)
        q1, q3, lower_fence, upper_fence = map(
            double, (stats.q1, stats.q3, *stats.fences)
        )
        return struct(
            lit(name).alias("column_name"),
            count(value).alias("n_values"),
            q1.alias("q1"),
            double(stats.median).alias("median_value"),
            q3.alias("q3"),
            lower_fence.alias("lower_fence"),
            upper_fence.alias("upper_fence"),
            least(F.min(when(value >= lower_fence, value)), q1).alias("lower_whisker"),
            greatest(F.max(when(value <= upper_fence, value)), q3).alias(
                "upper_whisker"
            ),
            count_if(value < lower_fence).alias("n_below"),
            count_if(value > upper_fence).alias("n_above"),
        )

    stats_df = df.agg(
        array(
            *[
                build_stats_struct(name, stats)
                for name, stats in column_quartiles.items()
            ]
        ).alias("boxes")
    )
    return stats_df.select(inline("boxes"))


def scatter_points(df: DataFrame, x: str, y: str) -> DataFrame:
    """Return each distinct non-null ``(x, y)`` pair with its row count."""
    points_df = df.select(number(x).alias("x"), number(y).alias("y")).dropna()
    return points_df.groupBy("x", "y").agg(count("*").alias("n_rows"))
