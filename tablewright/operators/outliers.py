"""Detect and remove outliers using the z-score and interquartile range (IQR) rules."""

import math
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import IntegralType

from tablewright.functions.names import column
from tablewright.functions.numeric import double, number
from tablewright.operators.quantiles import Quartiles, quartiles
from tablewright.operators.statistics import Moments, moments
from tablewright.session import run_concurrently, small_table

# A value is an outlier if it is more than this many standard deviations from the mean.
Z_THRESHOLD = 2.0

# Doubles represent integers exactly up to this limit, so integer and double comparisons agree.
_MAX_EXACT_INTEGER = 2**53

_AUDIT_SCHEMA = (
    "step_no int, column_name string, n_before long, q1 double, q3 double, lower_fence double, "
    "upper_fence double, n_missing long, n_below long, n_above long, n_after long"
)


def z_score(name: str, stats: Moments) -> Column:
    """Return the z-score using the population standard deviation; null for a constant column."""
    return (number(name) - double(stats.mean)) / double(stats.deviation or None)


def is_z_outlier(name: str, stats: Moments, threshold: float = Z_THRESHOLD) -> Column:
    """Return whether the absolute z-score exceeds ``threshold``; null if it is undefined."""
    return F.abs(z_score(name, stats)) > threshold


def is_iqr_outlier(name: str, stats: Quartiles) -> Column:
    """Return whether the value is strictly outside the IQR fences; null if it is missing."""
    return ~number(name).between(*map(double, stats.fences))


def _range_predicate(
    df: DataFrame, name: str, lower: float | None, upper: float | None
) -> Column:
    """Build a range predicate that supports pushdown. NaN compares greater than any bound.

    Integer columns get integer bounds, because double bounds would make Spark cast the column.
    """
    is_exact = all(
        bound is not None and abs(bound) < _MAX_EXACT_INTEGER
        for bound in (lower, upper)
    )
    if is_exact and isinstance(df.schema[name].dataType, IntegralType):
        return column(name).between(math.ceil(lower), math.floor(upper))
    return column(name).between(double(lower), double(upper))


def with_z_scores(df: DataFrame, name: str, known: Moments | None = None) -> DataFrame:
    """Add a ``z_score`` column. Pass precomputed moments as ``known`` to save a scan."""
    return df.withColumn("z_score", z_score(name, known or moments(df, [name])[name]))


def z_outliers(
    df: DataFrame,
    name: str,
    threshold: float = Z_THRESHOLD,
    known: Moments | None = None,
) -> DataFrame:
    """Return the z-score outlier rows with an added ``z_score`` column."""
    stats = known or moments(df, [name])[name]
    if stats.deviation and math.isfinite(stats.deviation):
        # Push down a conservative prefilter so the scan can skip inliers. The exact check follows.
        radius = threshold * stats.deviation * (1 - 1e-9) - 4 * math.ulp(stats.mean)
        df = df.filter(
            ~_range_predicate(df, name, stats.mean - radius, stats.mean + radius)
        )
    return with_z_scores(df.filter(is_z_outlier(name, stats, threshold)), name, stats)


def iqr_outliers(df: DataFrame, name: str, known: Quartiles | None = None) -> DataFrame:
    """Return the IQR outlier rows with added ``lower_fence`` and ``upper_fence`` columns."""
    stats = known or quartiles(df, [name])[name]
    fences = dict(zip(("lower_fence", "upper_fence"), map(double, stats.fences)))
    is_outlier = ~_range_predicate(df, name, *stats.fences) & number(name).isNotNull()
    return df.filter(is_outlier).withColumns(fences)


def compare_outlier_rules(
    df: DataFrame, names: Sequence[str], threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Count the values in each column flagged by both rules, by only one, or by neither."""
    col_moments, col_quartiles = run_concurrently(
        df.sparkSession, partial(moments, df, names), partial(quartiles, df, names)
    )

    def count_outliers(name: str) -> Column:
        z_flag = is_z_outlier(name, col_moments[name], threshold)
        iqr_flag = is_iqr_outlier(name, col_quartiles[name])
        return struct(
            lit(name).alias("column_name"),
            count(number(name)).alias("n_values"),
            count_if(z_flag & iqr_flag).alias("n_both"),
            count_if(z_flag).alias("n_z"),
            count_if(iqr_flag).alias("n_iqr"),
        )

    counts_df = df.agg(array(*map(count_outliers, names)).alias("columns")).select(
        inline("columns")
    )
    return counts_df.selectExpr(
        "column_name",
        "n_values",
        "n_both",
        "n_z - n_both AS n_z_only",
        "n_iqr - n_both AS n_iqr_only",
        "n_values - n_z - n_iqr + n_both AS n_neither",
    )


def compute_trim_steps(
    df: DataFrame, names: Sequence[str], exact: bool = True
) -> dict[str, Quartiles]:
    """Compute each column's quartiles on the rows that remain after trimming earlier columns.

    Each step depends on the previous ones, so it needs its own scan. A step reads only the current
    and earlier columns, and no rows are shuffled or materialized between steps.
    """
    steps: dict[str, Quartiles] = {}
    for name in names:
        step = quartiles(df, [name], exact)
        df = filter_within_fences(df, step)
        steps |= step
    return steps


def filter_within_fences(df: DataFrame, steps: Mapping[str, Quartiles]) -> DataFrame:
    """Keep rows within every step's fences, inclusive. Rows with a missing value are dropped."""
    for name, stats in steps.items():
        df = df.filter(_range_predicate(df, name, *stats.fences))
    return df


def trim_outliers(df: DataFrame, names: Sequence[str], exact: bool = True) -> DataFrame:
    """Remove IQR outliers column by column. If Q1 equals Q3, only that value is kept."""
    return filter_within_fences(df, compute_trim_steps(df, names, exact))


def trim_audit(df: DataFrame, steps: Mapping[str, Quartiles]) -> DataFrame:
    """Report each trim step's fences and its input, dropped and remaining row counts."""

    def drop_reason(name: str, stats: Quartiles) -> Column:
        value, (lower, upper) = number(name), map(double, stats.fences)
        return (
            when(value.isNull(), f"missing {name}")
            .when(value < lower, f"below {name}")
            .when(value > upper, f"above {name}")
        )

    first_reason = coalesce(
        *[drop_reason(name, stats) for name, stats in steps.items()], lit("kept")
    )
    counts = dict(df.groupBy(first_reason).count().collect())

    rows, n_before = [], sum(counts.values())
    for step_no, (name, stats) in enumerate(steps.items(), start=1):
        drop_counts = [
            counts.get(f"{reason} {name}", 0)
            for reason in ("missing", "below", "above")
        ]
        n_after = n_before - sum(drop_counts)
        rows.append(
            (
                step_no,
                name,
                n_before,
                stats.q1,
                stats.q3,
                *stats.fences,
                *drop_counts,
                n_after,
            )
        )
        n_before = n_after
    return small_table(df.sparkSession, rows, _AUDIT_SCHEMA)
