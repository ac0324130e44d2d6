"""Edge-case tests for column expressions and aggregate functions."""

import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tablewright.functions import numeric, text
from tablewright.functions.aggregates import pearson, fraction_where
from tablewright.functions.metrics import regression_metrics


@pytest.fixture(scope="module")
def apply(frame):
    def evaluate(column_fn, values, data_type):
        df = frame([(value,) for value in values], f"x {data_type}")
        return [result for (result,) in df.select(column_fn(col("x"))).collect()]

    return evaluate


def test_round_half_even_uses_binary_floating_point(apply):
    values = [0.125, 1.015, 8.345, -8.345, None]
    assert apply(numeric.round_half_even, values, "double") == [
        0.12,
        1.01,
        8.35,
        -8.35,
        None,
    ]


@given(st.lists(st.floats(-1e9, 1e9), min_size=30, max_size=60))
def test_round_half_even_matches_numpy(apply, values):
    assert (
        apply(numeric.round_half_even, values, "double") == np.round(values, 2).tolist()
    )


@pytest.mark.parametrize(
    ("extent", "values", "bands"),
    [
        ((0, 3), [0, 1, 2, 3, None], ["Low", "Low", "Medium", "High", None]),
        ((0, 3), [-9, 9], ["Low", "High"]),
        ((4, 4), [4, None], ["Medium", None]),
        ((None, None), [1], [None]),
        ((-1 / 7, 2 / 7), [0, 1 / 7], ["Low", "Medium"]),
    ],
)
def test_equal_width_bins_are_right_inclusive(apply, extent, values, bands):
    assert (
        apply(lambda x: numeric.equal_width_band(x, *extent), values, "double") == bands
    )


def test_smoothed_ratio_is_null_on_division_by_zero(apply):
    ratios = apply(
        lambda x: numeric.smoothed_ratio(lit(6.0), x), [2, 0, -1, None], "long"
    )
    assert ratios == [2, 6, None, None]


def test_normalized_strips_only_leading_and_trailing_whitespace(apply):
    padded = f"{text.WHITE_SPACE}A \u00a0B{text.WHITE_SPACE}"
    values = [padded, " \t", None, "İI ΟΔΟΣ", "E\u0301\u200b"]
    expected = ["a \u00a0b", "", None, "İI ΟΔΟΣ".lower(), "e\u0301\u200b"]
    assert apply(text.normalized, values, "string") == expected


@given(
    st.lists(
        st.text(text.WHITE_SPACE + "!~a\0\x7f\u00e0\U00020bb7", max_size=4), min_size=60
    )
)
def test_strip_matches_python(apply, values):
    values += [f"a{value}" for value in values] + [f"{value}a" for value in values]
    expected = [value.strip(text.WHITE_SPACE) for value in values]
    assert apply(text.strip, values, "string") == expected


def test_title_extraction_returns_first_match_or_null(apply):
    # These names are synthetic.
    long_name = "x" * 50_000 + " Sir. Late"
    names = ["Orr, Mrs. Dr. Bo", "Mr. First", "No title", long_name, "Ö, Zoë. A", None]
    titles = apply(
        lambda x: text.extract_first_match(x, text.TITLE_PATTERN), names, "string"
    )
    assert titles == ["Mrs", None, None, "Sir", None, None]


def test_text_length_counts_code_points(apply):
    assert apply(text.text_length, ["\U00020bb7e\u0301 ", "", None], "string") == [
        4,
        0,
        None,
    ]


@pytest.mark.parametrize(
    ("pairs", "r"),
    [
        ([(1, 2), (2, 4), (3, 6), (None, 0)], 1),
        ([(1, 3), (2, 1), (3, 2)], -0.5),
        ([(0.1, n) for n in range(50)] + [(7, None)], None),
        ([(1, 2)], None),
        ([], None),
    ],
)
def test_correlation_is_null_unless_both_columns_vary(frame, pairs, r):
    [(actual,)] = (
        frame(pairs, "a double, b double").agg(pearson(col("a"), col("b"))).collect()
    )
    assert actual == pytest.approx(r)


def test_fraction_where_treats_null_as_false(frame):
    scores_df = frame([(49,), (50,), (80,), (None,)], "x long")
    assert scores_df.agg(fraction_where(col("x") >= 50)).first()[0] == 0.5
    assert scores_df.limit(0).agg(fraction_where(col("x") >= 50)).first()[0] is None


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        (
            [(2, 1), (4, 4), (6, 8), (9, None)],
            (1, 5 / 3, math.sqrt(5 / 3), 0.375, -0.25, 5 / 18),
        ),
        ([(3, 3), (3, 3)], (0, 0, 0, 1, None, 0)),
        ([(4, 3), (4, 5)], (1, 1, 1, 0, None, 0.25)),
        ([(0, 1)], (1, 1, 1, None, None, 2.0**52)),
        ([], (None,) * 6),
    ],
)
def test_regression_metrics(frame, pairs, expected):
    metrics = regression_metrics(col("y"), col("p"), n_features=1)
    [actual] = frame(pairs, "y double, p double").agg(*metrics).collect()
    assert tuple(actual) == pytest.approx(expected)
