"""Aggregate expressions that return null when the result is undefined, even in ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    regr_sxx,
    regr_sxy,
    regr_syy,
    signum,
    sqrt,
    try_divide,
    when,
)


def varies(col: Column) -> Column:
    """Check whether the column is non-constant.

    Compares min and max because the computed variance of a constant can be slightly above 0.
    """
    return F.min(col) < F.max(col)


def pearson(x: Column, y: Column) -> Column:
    """Compute Pearson's r over pairwise-complete rows; null if either column is constant there."""
    both_vary = varies(when(y.isNotNull(), x)) & varies(when(x.isNotNull(), y))
    denominator = sqrt(regr_sxx(x, y) * regr_syy(x, y))
    r = try_divide(regr_sxy(x, y), denominator)
    return when(both_vary, when(F.abs(r) > 1, signum(r)).otherwise(r))


def fraction_where(condition: Column) -> Column:
    """Compute the fraction of all rows that match the condition, treating null as false."""
    return try_divide(count_if(condition), count("*"))
