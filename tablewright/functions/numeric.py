"""Row-wise numeric expressions."""

import math
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, rint, try_divide, when

from tablewright.functions.names import quoted

BAND_LABELS = ("Low", "Medium", "High")


def number(name: str) -> Column:
    """Cast the named column to double, converting NaN to null."""
    return expr(f"nanvl(CAST({quoted(name)} AS DOUBLE), NULL)")


def double(value: float | None) -> Column:
    """Create a double literal, or a null of type double if the value is None."""
    return expr("CAST(NULL AS DOUBLE)") if value is None else lit(float(value))


def integer_array(values: Iterable[int | None]) -> Column:
    """Create an ``array<bigint>`` literal in a single call, regardless of its length."""
    items = ", ".join("NULL" if value is None else f"{value:d}L" for value in values)
    return expr(f"CAST(array({items}) AS ARRAY<BIGINT>)")


def round_half_even(value: Column, places: int = 2) -> Column:
    """Round like NumPy: scale in binary floating point, round half to even, and scale back.

    Spark's ``bround`` uses the decimal representation, so it rounds 1.015 to 1.02 instead of 1.01.
    """
    factor = 10.0**places
    return rint(value * factor) / factor


def smoothed_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / (denominator + 1)``, or null on division by zero."""
    return try_divide(numerator, denominator + 1.0)


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return when(condition, 1).otherwise(0).cast("long")


def equal_width_edges(low: float, high: float, bins: int) -> list[float]:
    """Return the ``bins + 1`` edges of equal-width bins from ``low`` to ``high``."""
    return [low + (high - low) * i / bins for i in range(bins)] + [high]


def label_intervals(
    value: Column, lower_bounds: Sequence[Any], labels: Sequence[Any]
) -> Column:
    """Bin values into consecutive left-closed intervals and return their labels.

    ``lower_bounds`` holds the lower bound of every interval except the first, in ascending order.
    An interval with a null lower bound never matches.
    """
    intervals = reversed(list(zip(lower_bounds, labels[1:], strict=True)))
    cases = [when(value >= lit(bound), lit(label)) for bound, label in intervals]
    return coalesce(*cases, lit(labels[0]))


def equal_width_band(
    value: Column,
    low: float | None,
    high: float | None,
    labels: Sequence[str] = BAND_LABELS,
) -> Column:
    """Label values by equal-width, right-closed bins. The first and last bins are unbounded.

    Returns the middle label if ``low == high``, and null if the value or either bound is null.
    """
    if low is None or high is None:
        return lit(None).cast("string")
    if low == high:
        return when(value.isNotNull(), labels[(len(labels) - 1) // 2])
    # Rounding error from scaling can push a value that was on a bin edge a few ULPs above it.
    tolerance = 4 * math.ulp(max(abs(low), abs(high)))
    inner_edges = equal_width_edges(low, high, len(labels))[1:-1]
    cases = [
        when(value <= edge + tolerance, label)
        for edge, label in zip(inner_edges, labels)
    ]
    return coalesce(*cases, when(value.isNotNull(), labels[-1]))
