"""Tests for global row numbering and top-N row selection."""

import math

from pyspark.sql.functions import col, desc

from tablewright.operators.ranking import best_row, head_rows, with_global_position
from tests.comparing import assert_same_rows, get_physical_plan


def test_global_positions_are_consecutive_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(5_000).selectExpr("id", "if(id % 10 = 0, 'rare', 'hot') AS kind")
    ranked_df = with_global_position(df, [desc("id")], "place")
    assert ranked_df.filter("place = 4999 - id").count() == 5_000
    assert "SinglePartition" not in get_physical_plan(ranked_df)

    ranked_by_kind_df = with_global_position(df, [col("id")], "place", within="kind")
    expected = "if(kind = 'rare', id div 10, id - id div 10 - 1)"
    assert ranked_by_kind_df.filter(f"place = {expected}").count() == 5_000


def test_global_position_handles_empty_dataframe(spark):
    assert with_global_position(spark.range(0), [col("id")], "place").count() == 0


def test_head_rows_keeps_duplicates_and_ignores_input_order(frame):
    df = frame(
        [("b", 2), ("z", 1), ("a", 2), ("z", 1), (None, 9)], "name string, id long"
    )
    assert_same_rows(head_rows(df, "id", 3), [(1, "z", 1), (2, "z", 1), (3, "a", 2)])
    assert head_rows(df, "id", 50).count() == 5


def test_head_rows_sorts_null_keys_first(frame):
    df = frame([(3, "c"), (None, "b"), (None, "a"), (1, "d")], "id long, name string")
    assert_same_rows(head_rows(df, "id", 1), [(1, None, "a")])
    assert_same_rows(
        head_rows(df, "id", 3), [(1, None, "a"), (2, None, "b"), (3, 1, "d")]
    )


def test_best_row_breaks_ties_by_lowest_key(frame):
    df = frame(
        [(1, None), (2, math.nan), (4, 0.9), (3, 0.9), (5, 0.1)], "id int, score double"
    )
    assert_same_rows(best_row(df, col("score"), "id"), [(3, 0.9)])
