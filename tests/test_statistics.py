"""Tests for descriptive statistics, chart data and outlier detection."""

import math

import numpy as np
import pytest

from tablewright.operators import charts, outliers, statistics
from tablewright.operators.quantiles import quartiles
from tablewright.queries import cleaning, features, tables
from tablewright.queries.statistics import approx_quartiles
from tests import brute_force
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def numbers(frame):
    return lambda *values: frame([(value,) for value in values], "x double")


def assert_near_quantile(estimate, values, probability):
    """Assert that the quantile estimate has a relative rank error of at most 0.001."""
    sorted_values = np.sort(values.dropna())
    n = values.count()
    lower = math.floor((probability - 0.001) * n)
    upper = math.ceil((probability + 0.001) * n) + 1
    assert (
        sorted_values[max(lower, 1) - 1] <= estimate <= sorted_values[min(upper, n) - 1]
    )


def test_describe_ignores_missing_values_per_column(frame):
    rows = [(1, 4.0, None), (2, math.nan, None), (3, None, None), (10, None, None)]
    expected = [
        ("a", 4, 4, math.sqrt(50 / 3), 1, 1.75, 2.5, 4.75, 10),
        ("b", 1, 4, None, 4, 4, 4, 4, 4),
        ("c", 0, *[None] * 7),
    ]
    df = frame(rows, "a long, b double, c long")
    assert_same_rows(statistics.describe(df, df.columns), expected)


def test_constant_column_has_null_z_scores_and_no_outliers(numbers):
    df = numbers(*[0.1] * 101)
    assert outliers.with_z_scores(df, "x").where("z_score IS NULL").count() == 101
    assert outliers.z_outliers(df, "x").count() == 0
    assert_same_rows(
        outliers.compare_outlier_rules(df, ["x"]), [("x", 101, 0, 0, 0, 101)]
    )


def test_value_on_iqr_fence_is_not_an_outlier(numbers):
    assert outliers.iqr_outliers(numbers(-1, 2, 3, 4, 7, None), "x").count() == 0
    assert_same_rows(
        outliers.iqr_outliers(numbers(-1, 2, 3, 4, 7.5), "x"), [(7.5, -1, 7)]
    )


def test_trimming_with_zero_iqr_keeps_one_distinct_value(numbers):
    df = numbers(0, 0, 0, 0, 5, None, math.nan)
    assert_same_rows(outliers.trim_outliers(df, ["x"]), [(0,)] * 4)


def test_trimming_recomputes_quartiles_on_remaining_rows(frame):
    df = frame([(1, 0)] * 4 + [(1, 5), (9, 5)], "a long, b long")
    assert outliers.trim_outliers(df, ["a", "b"]).count() == 4
    assert outliers.trim_outliers(df, ["b", "a"]).count() == 5


def test_trimming_all_null_column_drops_every_row(frame):
    df = frame([(None, 1), (None, 2)], "a long, b long")
    audit_df = outliers.trim_audit(df, outliers.compute_trim_steps(df, ["a", "b"]))
    nulls = [None] * 4
    assert_same_rows(
        audit_df, [(1, "a", 2, *nulls, 2, 0, 0, 0), (2, "b", 0, *nulls, 0, 0, 0, 0)]
    )


@pytest.mark.parametrize("values", [range(0, 101, 5), (-1, 13, 13, 139), (7, 7)])
def test_histogram_matches_numpy(numbers, values):
    counts, edges = np.histogram(values)
    expected = zip(range(1, 11), edges, edges[1:], counts)
    assert_same_rows(charts.histogram(numbers(*values, None), "x"), expected)


def test_charts_handle_all_null_column(numbers):
    null_df = numbers(None)
    assert charts.histogram(null_df, "x").count() == 0
    stats_df = charts.box_plot_stats(null_df, quartiles(null_df, ["x"]))
    assert_same_rows(stats_df, [("x", 0, *[None] * 7, 0, 0)])


def test_box_plot_whisker_is_clamped_to_quartile(numbers):
    df = numbers(0, 0, 0, 100)
    [stats] = charts.box_plot_stats(df, quartiles(df, ["x"])).collect()
    assert (stats.q3, stats.upper_whisker, stats.n_above) == (25, 25, 1)


def test_approx_quartiles_have_bounded_rank_error(spark, estimated_dir):
    passengers = brute_force.read(estimated_dir, tables.PASSENGERS)
    summaries = approx_quartiles(spark, estimated_dir).collect()
    assert [summary.column_name for summary in summaries] == list(
        tables.PASSENGER_NUMERIC_COLUMNS
    )
    for column, n_values, minimum, *estimates, maximum in summaries:
        values = passengers[column]
        assert (n_values, minimum, maximum) == (
            values.count(),
            values.min(),
            values.max(),
        )
        for estimate, probability in zip(estimates, (0.25, 0.5, 0.75)):
            assert_near_quantile(estimate, values, probability)


def test_approx_outlier_trim_reports_exact_row_counts(spark, data_dir, output):
    housing = brute_force.read(data_dir, tables.HOUSING)
    for step in cleaning.approx_outlier_trim(spark, data_dir, output.root).collect():
        values = housing[step.column_name]
        assert_near_quantile(step.q1, values, 0.25)
        assert_near_quantile(step.q3, values, 0.75)
        housing = housing[values.between(step.lower_fence, step.upper_fence)]
        assert (step.n_before, step.n_after) == (len(values), len(housing))
    assert_same_rows(output.read_table("trimmed_housing"), housing)


def test_approx_scaling_uses_reported_quartiles(spark, data_dir):
    housing = brute_force.read(data_dir, tables.HOUSING)
    result = features.approx_impute_and_scale(spark, data_dir).toPandas()
    for column in ("price", "area"):
        column_rows = result[result.column_name == column]
        [(q1, median, q3)] = (
            column_rows[["q1", "median_value", "q3"]].drop_duplicates().to_numpy()
        )
        for estimate, probability in ((q1, 0.25), (median, 0.5), (q3, 0.75)):
            assert_near_quantile(estimate, housing[column], probability)
        scaled = (housing[column].fillna(median) - median) / (q3 - q1)
        expected = housing[["row_no", column]].assign(scaled=scaled)
        assert_same_rows(column_rows[["row_no", "raw_value", "scaled_value"]], expected)
