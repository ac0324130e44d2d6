"""Row-level derived features."""

import operator
from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement, groupby

from pyspark.sql import Column, DataFrame

from tablewright.functions.names import column
from tablewright.functions.numeric import indicator, number, smoothed_ratio
from tablewright.functions.text import TITLE_PATTERN, extract_first_match, text_length


def with_title(df: DataFrame, name: str = "full_name") -> DataFrame:
    """Add the ``title`` extracted from a person's name, such as Mr or Dr; null if there is none."""
    return df.withColumn("title", extract_first_match(column(name), TITLE_PATTERN))


def with_name_length(df: DataFrame, name: str = "full_name") -> DataFrame:
    """Add ``name_length``, measured in code points."""
    return df.withColumn("name_length", text_length(column(name)))


def with_family_size(
    df: DataFrame, siblings: str = "sibsp", parents: str = "parch"
) -> DataFrame:
    """Add ``family_size``: the sum of the ``siblings`` and ``parents`` columns, plus the person."""
    return df.withColumn("family_size", column(siblings) + column(parents) + 1)


def with_is_alone(df: DataFrame) -> DataFrame:
    """Add ``is_alone``: 1 if ``family_size`` is 1, and 0 otherwise, including when it is null."""
    return df.withColumn("is_alone", indicator(column("family_size") == 1))


def with_price_per_area(
    df: DataFrame, price: str = "price", area: str = "area"
) -> DataFrame:
    """Add ``price_per_area``, smoothed to avoid division by zero when the area is 0."""
    return df.withColumn("price_per_area", smoothed_ratio(number(price), number(area)))


def polynomial_factors(names: Sequence[str], degree: int) -> dict[str, tuple[str, ...]]:
    """Map each polynomial term up to ``degree`` (e.g. ``a``, ``a^2``, ``a*b``) to its factors."""
    return {
        _term_name(factors): factors
        for term_degree in range(1, degree + 1)
        for factors in combinations_with_replacement(names, term_degree)
    }


def polynomial_terms(names: Sequence[str], degree: int) -> dict[str, Column]:
    """Build a product expression for each term in ``polynomial_factors``.

    A term is null only if one of its own factors is null.
    """
    return {
        term: reduce(operator.mul, map(number, factors))
        for term, factors in polynomial_factors(names, degree).items()
    }


def _term_name(factors: Sequence[str]) -> str:
    powers = [(name, len(list(group))) for name, group in groupby(factors)]
    return "*".join(name if power == 1 else f"{name}^{power}" for name, power in powers)
