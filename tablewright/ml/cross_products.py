"""Sufficient statistics for linear models: column means and centered cross products.

The statistics can be merged across subsets of a table, so a single scan grouped by fold is enough
to fit every linear model on every combination of folds.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr

# When the search value is absent, array_contains returns null if and only if an element is null.
_IS_COMPLETE = "array_contains(xs, double('NaN')) IS NOT NULL"


@dataclass(frozen=True)
class CrossProducts:
    """The row count, column means and scatter matrix (sums of mean-centered cross products)."""

    n_rows: int
    means: np.ndarray
    scatter: np.ndarray

    def __add__(self, other: "CrossProducts") -> "CrossProducts":
        """Merge two sets of statistics using the update of Chan, Golub and LeVeque (1979)."""
        n_rows = self.n_rows + other.n_rows
        delta = other.means - self.means
        other_weight = other.n_rows / n_rows
        between_scatter = np.outer(delta, delta) * self.n_rows * other_weight
        return CrossProducts(
            n_rows,
            self.means + delta * other_weight,
            self.scatter + other.scatter + between_scatter,
        )

    def select(self, indices: list[int]) -> "CrossProducts":
        """Return the cross products of the columns at ``indices``."""
        scatter = self.scatter[np.ix_(indices, indices)]
        return CrossProducts(self.n_rows, self.means[indices], scatter)


def compute_cross_products(
    df: DataFrame, values: Sequence[Column], group_cols: Sequence[str] = ()
) -> dict[tuple, CrossProducts]:
    """Compute cross products per group in one pass, skipping rows with a null in ``values``.

    Results are collected to the driver, so the number of groups should be small. Covariances use
    running means to avoid losing precision on large values. Each matrix entry is aggregated as a
    separate group, so the generated code is the same small loop for any number of columns.
    """
    entries_df = (
        df.select(*group_cols, array(*values).alias("xs"))
        # Incomplete rows explode to nothing. A filter would be pushed down and evaluate xs twice.
        .selectExpr("*", f"posexplode(if({_IS_COMPLETE}, xs, NULL)) AS (i, a)")
        .selectExpr(*group_cols, "i", "a", "posexplode(xs) AS (j, b)")
        .filter("j <= i")
        .groupBy(*group_cols, "i", "j")
        .agg(
            expr("count(*) AS n_rows"),
            expr("min(a) < max(a) AS varies"),
            expr("if(min(a) < max(a), avg(a), min(a)) AS mean"),
            expr("covar_pop(a, b) AS covariance"),
        )
    )
    entries_by_group = defaultdict(list)
    for entry in entries_df.collect():
        entries_by_group[entry[: len(group_cols)]].append(entry)
    return {
        group: _assemble_cross_products(entries)
        for group, entries in entries_by_group.items()
    }


def with_dummies(
    products: CrossProducts,
    df: DataFrame,
    values: Sequence[Column],
    active_dummies: Column,
    dummy_names: Sequence[str],
) -> CrossProducts:
    """Extend ``products``, the cross products of ``values``, with 0/1 dummy variables.

    ``active_dummies`` holds the names of each row's true dummies. The new entries are derived from
    the dummies' co-occurrence counts and the per-dummy sums of the centered values.
    """
    n_rows, n_values = products.n_rows, len(values)
    arrays_df = df.select(array(*values).alias("xs"), active_dummies.alias("names"))
    pairs_df = arrays_df.selectExpr(
        "*", f"explode(if({_IS_COMPLETE}, names, NULL)) AS a"
    )
    pairs_df = pairs_df.selectExpr("xs", "a", "explode(names) AS b").filter("b <= a")
    centered_sums = [
        F.sum(col("xs")[i] - mean) for i, mean in enumerate(products.means.tolist())
    ]

    indices = {dummy: i for i, dummy in enumerate(dummy_names)}
    pair_counts = np.zeros((len(indices), len(indices)))
    cross_scatter = np.zeros((len(indices), n_values))
    for a, b, count, *sums in (
        pairs_df.groupBy("a", "b").agg(F.count("*"), *centered_sums).collect()
    ):
        if a in indices and b in indices:
            pair_counts[indices[a], indices[b]] = pair_counts[
                indices[b], indices[a]
            ] = count
            if a == b:
                cross_scatter[indices[a]] = sums
    dummy_means = np.diag(pair_counts) / n_rows
    dummy_scatter = pair_counts - np.outer(dummy_means, dummy_means) * n_rows
    scatter = np.block(
        [[products.scatter, cross_scatter.T], [cross_scatter, dummy_scatter]]
    )
    return CrossProducts(n_rows, np.concatenate((products.means, dummy_means)), scatter)


def _assemble_cross_products(entries: Sequence[Row]) -> CrossProducts:
    diagonal = sorted(
        (entry for entry in entries if entry.i == entry.j), key=lambda entry: entry.i
    )
    n_rows = diagonal[0].n_rows
    has_variance = [entry.varies for entry in diagonal]
    covariances = np.zeros((len(diagonal), len(diagonal)))
    for entry in entries:
        covariances[entry.i, entry.j] = covariances[entry.j, entry.i] = entry.covariance
    # Mask constant columns so that rounding errors cannot give them a nonzero variance.
    scatter = covariances * n_rows * np.outer(has_variance, has_variance)
    return CrossProducts(n_rows, np.array([entry.mean for entry in diagonal]), scatter)
