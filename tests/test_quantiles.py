"""Tests for exact order statistics and quantiles against sort-based reference results."""

import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from tablewright.functions.numeric import integer_array
from tablewright.operators.order_statistics import SeriesSet, select_ranks
from tablewright.operators.quantiles import Quartiles, medians, quantiles, quartiles

QUANTILE_LEVELS = [0, 0.01, 0.25, 1 / 3, 0.5, 0.75, 0.999, 1]


def select_values_at_ranks(df, ranks, slices, grid=None):
    return select_ranks(SeriesSet(df, [col("x")]), integer_array(ranks), grid, slices)[
        0
    ].values


def test_quartiles_use_linear_interpolation(frame):
    df = frame([(1.0,), (2.0,), (3.0,), (10.0,), (None,), (math.nan,)], "x double")
    stats = quartiles(df, ["x"])["x"]
    assert stats == Quartiles(4, 1, 1.75, 2.5, 4.75, 10)
    assert stats.fences == (-2.75, 9.25)


def test_all_null_column_has_no_quartiles(frame):
    stats_by_col = quartiles(frame([(None, 5)], "a double, b long"), ["a", "b"])
    assert stats_by_col["a"] == Quartiles(0, None, None, None, None, None)
    assert stats_by_col["a"].fences == (None, None)
    assert stats_by_col["b"] == Quartiles(1, 5, 5, 5, 5, 5)


def test_quantiles_match_numpy_exactly(frame):
    rng, n = np.random.default_rng(1), 20_001
    samples = {
        "normal": rng.normal(size=n),
        "narrow": 1e9 + rng.random(n) / 1e3,
        "vast": rng.choice([-1, 1], n) * 10 ** rng.uniform(-300, 300, n),
        "hot": np.where(rng.random(n) < 1 / 3, 0.5, rng.random(n)),
        "few": rng.integers(-2, 3, n).astype(float),
    }
    df = frame(zip(*samples.values()), ", ".join(f"{name} double" for name in samples))
    actual = quantiles(df, list(samples), QUANTILE_LEVELS)
    assert actual == {
        name: (n, np.quantile(x, QUANTILE_LEVELS).tolist())
        for name, x in samples.items()
    }


@pytest.mark.parametrize("grid", [None, "0L * series"])
def test_select_ranks_refines_buckets_for_any_initial_grid(frame, grid):
    values = [2**62 + step**2 for step in range(200)] + [-(2**63), 0, 2**63 - 1]
    df = frame([(value,) for value in values], "x long")
    ranks = [0, 1, 2, 3, 77, 200, 201, 202]
    actual = select_values_at_ranks(
        df, ranks, slices=512 if grid else 8, grid=grid and expr(grid)
    )
    assert actual == {rank: sorted(values)[rank] for rank in ranks}


@given(st.lists(st.floats(allow_nan=False), min_size=5, max_size=40))
def test_select_ranks_matches_sorted_order_for_arbitrary_doubles(frame, values):
    actual = select_values_at_ranks(
        frame([(value,) for value in values], "x double"), range(len(values)), 16
    )
    assert actual == dict(enumerate(sorted(values)))


def test_weighted_median_treats_weights_as_frequencies(frame):
    df = frame([(1, 3), (5, 1), (9, 4)], "x long, n long")
    assert medians(df, ["x"], weight=col("n")) == {"x": 7}


def test_quantiles_reject_levels_outside_unit_interval(frame):
    with pytest.raises(ValueError, match="between 0 and 1"):
        quantiles(frame([(1,)], "x long"), ["x"], [50])
