"""Descriptive statistics. Missing values are ignored per column."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    inline,
    lit,
    regr_count,
    struct,
    var_pop,
)

from tablewright.functions.aggregates import pearson, fraction_where
from tablewright.functions.numeric import number
from tablewright.operators.quantiles import quantiles, quartiles
from tablewright.session import run_concurrently, small_table

_FIVE_NUMBER_SCHEMA = (
    "min_value double, q1 double, median_value double, q3 double, max_value double"
)


@dataclass(frozen=True)
class Moments:
    """A column's count, min, max, mean and population variance.

    All but the count are None if the column has no values.
    """

    n_values: int
    minimum: float | None
    maximum: float | None
    mean: float | None
    variance: float | None

    @property
    def deviation(self) -> float | None:
        """The population standard deviation, which divides by n."""
        return math.sqrt(self.variance) if self.n_values else None

    @property
    def sample_variance(self) -> float | None:
        return (
            self.variance * self.n_values / (self.n_values - 1)
            if self.n_values > 1
            else None
        )

    @property
    def sample_deviation(self) -> float | None:
        return math.sqrt(self.sample_variance) if self.n_values > 1 else None


def moments(df: DataFrame, names: Sequence[str]) -> dict[str, Moments]:
    """Compute the moments of each column in a single pass."""
    if not names:
        return {}
    agg_funcs = (count, F.min, F.max, avg, var_pop)
    agg_exprs = [
        struct(*[func(value) for func in agg_funcs]) for value in map(number, names)
    ]
    [row] = df.agg(*agg_exprs).collect()
    col_moments = {}
    for name, (n_values, minimum, maximum, mean, variance) in zip(names, row):
        if n_values and minimum == maximum:
            # Rounding error must not give a constant column a nonzero variance to divide by.
            mean, variance = minimum, 0.0
        col_moments[name] = Moments(n_values, minimum, maximum, mean, variance)
    return col_moments


def describe(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return each column's count, mean, sample standard deviation, min, max and exact quartiles."""
    spark = df.sparkSession
    col_moments, col_quartiles = run_concurrently(
        spark, partial(moments, df, names), partial(quartiles, df, names)
    )
    rows = [
        (
            name,
            m.n_values,
            m.mean,
            m.sample_deviation,
            q.minimum,
            q.q1,
            q.median,
            q.q3,
            q.maximum,
        )
        for name, m, q in zip(names, col_moments.values(), col_quartiles.values())
    ]
    base_schema = (
        "column_name string, n_values long, mean_value double, stddev_value double"
    )
    return small_table(spark, rows, f"{base_schema}, {_FIVE_NUMBER_SCHEMA}")


def five_number_summary(
    df: DataFrame, names: Sequence[str], exact: bool = True
) -> DataFrame:
    """Return each column's count, min, max, and exact or approximate quartiles."""
    rows = [
        (name, q.n_values, q.minimum, q.q1, q.median, q.q3, q.maximum)
        for name, q in quartiles(df, names, exact).items()
    ]
    return small_table(
        df.sparkSession,
        rows,
        f"column_name string, n_values long, {_FIVE_NUMBER_SCHEMA}",
    )


def percentiles(
    df: DataFrame, names: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Return exact interpolated percentiles, with one row per column and percent."""
    col_quantiles = quantiles(df, names, [percent / 100 for percent in percents])
    rows = [
        (name, percent, n_values, value)
        for name, (n_values, values) in col_quantiles.items()
        for percent, value in zip(percents, values)
    ]
    schema = "column_name string, pct int, n_values long, pct_value double"
    return small_table(df.sparkSession, rows, schema)


def probabilities(df: DataFrame, events: Mapping[str, Column]) -> DataFrame:
    """Return a single row with the fraction of all rows that satisfy each named condition."""
    return df.agg(
        *[fraction_where(condition).alias(name) for name, condition in events.items()]
    )


def correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute Pearson's r for each column pair in a single pass, using pairwise-complete rows."""

    def aggregate_pair(name_a: str, name_b: str) -> Column:
        a, b = number(name_a), number(name_b)
        return struct(
            lit(name_a).alias("column_a"),
            lit(name_b).alias("column_b"),
            regr_count(a, b).alias("n_pairs"),
            pearson(a, b).alias("r"),
        )

    agg_df = df.agg(array(*[aggregate_pair(*pair) for pair in pairs]).alias("pairs"))
    return agg_df.select(inline("pairs"))


def correlation_matrix(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return ``correlations`` for every ordered pair by mirroring the upper triangle."""
    triangle_df = correlations(df, list(combinations_with_replacement(names, 2)))
    symmetric_pairs = (
        "array_distinct(array(array(column_a, column_b), array(column_b, column_a)))"
    )
    return triangle_df.selectExpr(
        f"explode({symmetric_pairs}) AS pair", "n_pairs", "r"
    ).selectExpr(
        "pair[0] AS column_a",
        "pair[1] AS column_b",
        "n_pairs",
        "if(pair[0] = pair[1], signum(r), r) AS r",
    )
