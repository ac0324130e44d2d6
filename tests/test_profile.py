"""Tests for data profiling, value frequencies and sketch-based estimates."""

import math

import pytest

from tablewright.operators import duplicates, frequencies, profile, sketches
from tablewright.queries import profiling, tables
from tests import brute_force
from tests.comparing import assert_same_rows


def test_duplicate_detection_treats_null_and_nan_as_equal(frame):
    rows = [(7, 1, None), (3, 1, math.nan), (5, 1, 2.0)]
    df = frame(rows, "row_no long, a long, b double")
    assert_same_rows(duplicates.count_duplicates(df), [(3, 1, None, 2), (5, 1, 2.0, 1)])
    assert_same_rows(duplicates.duplicate_count(df), [(3, 1)])


def test_quality_report_handles_empty_dataframe(frame):
    report_df = profile.quality_report(frame([], "a long, `b.c` string"))
    assert_same_rows(
        report_df, [("a", 1, "bigint", 0, 0, 2, 0), ("b.c", 2, "string", 0, 0, 2, 0)]
    )


def test_mode_breaks_ties_by_value_for_numbers_and_by_code_point_for_strings(frame):
    rows = [
        (10, "b", None),
        (9, "a", None),
        (10, "b", None),
        (9, "a", None),
        (1, "A", None),
    ]
    df = frame(rows, "n long, t string, blank string")
    expected = [("n", "9", 2, 2), ("t", "a", 2, 2), ("blank", None, 0, 0)]
    assert_same_rows(frequencies.column_modes(df, df.columns), expected)
    assert frequencies.modes(df, df.columns) == {"n": "9", "t": "a", "blank": None}


def test_value_counts_are_sorted_by_descending_frequency(frame):
    df = frame([("b",), ("c",), ("a",), ("c",), (None,)], "t string")
    counts = frequencies.value_counts(df, ["t"]).collect()
    assert counts == [("t", "c", 2), ("t", "a", 1), ("t", "b", 1)]


def test_distinct_counts_merge_signed_zeros_and_ignore_nan(frame):
    df = frame([(0.0, ""), (-0.0, ""), (math.nan, None)], "x double, t string")
    assert_same_rows(frequencies.distinct_counts(df, ["x", "t"]), [("x", 1), ("t", 1)])
    estimates_df = sketches.estimated_distinct_counts(df, ["x", "t"])
    assert_same_rows(estimates_df, [("x", 2, 1), ("t", 2, 1)])
    assert_same_rows(
        sketches.estimated_distinct_counts(df.limit(0), ["x"]), [("x", 0, 0)]
    )


def test_estimated_cardinalities_are_within_five_percent(spark, estimated_dir):
    estimates = profiling.approx_distinct_counts(spark, estimated_dir).collect()
    assert len(estimates) == 26
    for dataset, col_name, n_values, estimate in estimates:
        values = brute_force.read(estimated_dir, dataset)[col_name]
        assert estimate <= n_values == values.count()
        assert estimate == pytest.approx(values.nunique(), rel=0.05, abs=2)


def test_sketches_merge_across_partitions(spark):
    text_expr = (
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 50 = 1 THEN '' ELSE string(id) END"
    )
    df = spark.range(0, 300_000, 1, 20).selectExpr(
        f"{text_expr} AS t", "string(NULL) AS hollow"
    )
    frequent_rows = sketches.frequent_values(df, df.columns).collect()
    estimates = {row.value_text: row.n_rows_estimate for row in frequent_rows}
    assert estimates == pytest.approx({"hot": 100_000, "": 4_000}, abs=300)

    null_col_stats, text_col_stats = sorted(
        sketches.estimated_distinct_counts(df, df.columns).collect()
    )
    assert null_col_stats == ("hollow", 0, 0)
    assert text_col_stats == ("t", 300_000, pytest.approx(196_002, rel=0.02))


def test_frequent_values_include_common_and_exclude_rare_values(spark, estimated_dir):
    frequent_rows = profiling.approx_frequent_values(spark, estimated_dir).collect()
    passengers = brute_force.read(estimated_dir, tables.PASSENGERS)
    for col_name in tables.PASSENGER_TEXT_COLUMNS:
        counts = passengers[col_name].value_counts()
        n = passengers[col_name].count()
        rows_by_value = {
            row.value_text: row for row in frequent_rows if row.column_name == col_name
        }
        assert set(counts.index[counts >= n / 100]) <= set(rows_by_value)
        for value, row in rows_by_value.items():
            assert row.n_values == n
            assert counts[value] >= n / 200 >= abs(row.n_rows_estimate - counts[value])
