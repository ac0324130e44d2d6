"""Exact interpolated quantiles and approximate quantiles with bounded rank error.

Approximate quantiles stop ``select_ranks`` early and usually need one pass. This is faster than
``percentile_approx``, avoids merging summaries in a single task, and gives the same results
regardless of partitioning or row order.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tablewright.functions.numeric import number
from tablewright.operators.order_statistics import (
    RankSelection,
    SeriesSet,
    select_ranks,
)

# Tukey's rule: the fences lie this many interquartile ranges outside the quartiles.
IQR_MULTIPLIER = 1.5
# Maximum rank error of an approximate quantile, as a fraction of the value count.
RANK_TOLERANCE = 0.0009


class Quantiles(NamedTuple):
    """A column's value count and quantiles. The quantiles are None if it has no values."""

    n_values: int
    values: list[float | None]


@dataclass(frozen=True)
class Quartiles:
    """A column's five-number summary. The statistics are None if it has no values."""

    n_values: int
    minimum: float | None
    q1: float | None
    median: float | None
    q3: float | None
    maximum: float | None

    @property
    def iqr(self) -> float | None:
        return self.q3 - self.q1 if self.n_values else None

    @property
    def fences(self) -> tuple[float, float] | tuple[None, None]:
        """The lower and upper Tukey fences. Values strictly outside them are outliers."""
        if not self.n_values:
            return None, None
        return self.q1 - IQR_MULTIPLIER * self.iqr, self.q3 + IQR_MULTIPLIER * self.iqr


def quantiles(
    df: DataFrame,
    names: Sequence[str],
    levels: Sequence[float],
    weight: Column | int = 1,
    exact: bool = True,
) -> dict[str, Quantiles]:
    """Compute each column's quantiles, interpolating linearly at position ``(n - 1) * level``.

    Missing values are ignored per column. ``weight`` is the frequency weight of each row.
    """
    if not all(0 <= level <= 1 for level in levels):
        raise ValueError(
            f"Quantile levels must lie between 0 and 1, not {list(levels)}"
        )
    if not names:
        return {}
    levels_sql = ", ".join(f"{float(level)}D" for level in levels)
    adjacent_ranks = "array(floor((total - 1) * level), ceil((total - 1) * level))"
    ranks = expr(f"flatten(transform(array({levels_sql}), level -> {adjacent_ranks}))")
    series = SeriesSet(df, [number(name) for name in names], weight=weight)
    by_series = select_ranks(series, ranks, tolerance=0 if exact else RANK_TOLERANCE)
    selections = [
        by_series.get(series_id, RankSelection()) for series_id in range(len(names))
    ]
    return {
        name: Quantiles(
            selection.total, [_interpolate(selection, level) for level in levels]
        )
        for name, selection in zip(names, selections)
    }


def _interpolate(selection: RankSelection, level: float) -> float | None:
    if not selection.total:
        return None
    position = (selection.total - 1) * float(level)
    low = selection.values[math.floor(position)]
    high = selection.values[math.ceil(position)]
    if low == high:
        return low
    # Interpolate from the nearer endpoint to match NumPy and pandas bit for bit.
    fraction = position % 1
    return (
        low + (high - low) * fraction
        if fraction < 0.5
        else high - (high - low) * (1 - fraction)
    )


def medians(
    df: DataFrame, names: Sequence[str], weight: Column | int = 1
) -> dict[str, float | None]:
    """Compute each column's exact median, averaging the two middle values for even counts."""
    return {
        name: median
        for name, (_, [median]) in quantiles(df, names, [0.5], weight).items()
    }


def quartiles(
    df: DataFrame, names: Sequence[str], exact: bool = True
) -> dict[str, Quartiles]:
    """Compute each column's five-number summary. The count, min and max are always exact."""
    col_quantiles = quantiles(df, names, [0, 0.25, 0.5, 0.75, 1], exact=exact)
    return {
        name: Quartiles(n_values, *values)
        for name, (n_values, values) in col_quantiles.items()
    }
