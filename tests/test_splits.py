"""Tests that splits and folds are exactly sized, pseudorandom and independent of partitioning."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.errors import TooManyValuesError
from tablewright.operators import splits
from tablewright.queries import splitting, tables
from tests import brute_force
from tests.comparing import assert_same_rows, assert_same_table, get_physical_plan


def count_rows_by(df, column="split"):
    return dict(df.groupBy(column).count().collect())


def expected_fold_sizes(n_rows):
    return dict(enumerate(map(len, np.array_split(range(n_rows), 5))))


@pytest.mark.parametrize("n", [0, 1, 2, 11, 15, 100_003])
def test_three_way_split_sizes_are_exact(spark, n):
    split_df = splits.with_split(spark.range(n), "id", valid_share=0.25)
    assert count_rows_by(split_df) == brute_force.split_counts(n, with_valid=True)


def test_split_depends_on_seed_not_partitioning(spark):
    df = spark.range(2_000)
    split_df = splits.with_split(df, "id")
    assert_same_rows(splits.with_split(df.repartition(7), "id"), split_df)
    assert splits.with_split(df, "id", seed=1).exceptAll(split_df).count() > 500
    assert "Exchange" not in get_physical_plan(split_df)


def test_split_is_uncorrelated_with_keys(spark):
    test_ids = (
        splits.with_split(spark.range(50_000), "id")
        .where("split = 'test'")
        .toPandas()
        .id
    )
    for buckets in (test_ids // 5_000, test_ids % 10):
        assert buckets.value_counts().between(880, 1_120).all()


def test_split_sizes_are_exact_for_string_keys(spark):
    df = spark.range(501).selectExpr("concat('k', id) AS name")
    assert count_rows_by(splits.with_split(df, "name")) == {"test": 101, "train": 400}


def test_stratified_split_allocates_classes_proportionally(spark):
    df = spark.range(891).selectExpr("id", "int(id >= 549) AS label")
    counts = (
        splits.with_stratified_split(df, "id", "label")
        .groupBy("label", "split")
        .count()
    )
    expected = [(0, "train", 439), (1, "train", 273), (0, "test", 110), (1, "test", 69)]
    assert_same_rows(counts, expected)


def test_stratified_split_handles_null_and_singleton_classes(spark):
    label = (
        "CASE WHEN id < 50 THEN NULL WHEN id < 149 THEN 'a' ELSE 'lone' END AS label"
    )
    split_df = splits.with_stratified_split(
        spark.range(150).selectExpr("id", label), "id", "label"
    )
    assert count_rows_by(split_df.where("split = 'train'"), "label") == {
        None: 40,
        "a": 79,
        "lone": 1,
    }


def test_stratified_split_rejects_high_cardinality_label(spark):
    with pytest.raises(TooManyValuesError, match="stratify"):
        splits.with_stratified_split(spark.range(splits.MAX_CLASSES + 1), "id", "id")


def test_apportion_breaks_remainder_ties_by_class_order():
    assert splits.apportion(3, [0, 2, 2]) == [0, 2, 1]


@settings(max_examples=300)
@given(
    st.lists(
        st.integers(0, 10**13) | st.integers(0, 9), min_size=1, max_size=6
    ).filter(any)
)
def test_stratified_sizes_preserve_totals_and_proportions(class_sizes):
    n = sum(class_sizes)
    by_class = splits.stratified_sizes(class_sizes, valid_share=0.25)
    totals = brute_force.split_counts(n, with_valid=True)
    assert sum(map(Counter, by_class), Counter()) == totals
    for size, counts in zip(class_sizes, by_class):
        assert sum(counts.values()) == size and min(counts.values()) >= 0
        assert all(
            abs(counts[split] * n - total * size) < 2 * n
            for split, total in totals.items()
        )


def test_ordered_folds_are_contiguous(spark):
    df = spark.range(0, 70, 10)
    expected = zip(range(0, 70, 10), range(7), [0, 0, 1, 1, 2, 3, 4])
    assert_same_rows(splits.with_ordered_folds(df, "id"), expected)
    assert count_rows_by(splits.with_folds(df.limit(3), "id"), "fold") == {
        0: 1,
        1: 1,
        2: 1,
    }


def test_random_split_query(spark, data_dir):
    result = splitting.random_split(spark, data_dir).toPandas()
    assert_same_table(
        result, brute_force.distinct(brute_force.read(data_dir, tables.STUDY))
    )
    assert Counter(result.split) == brute_force.split_counts(len(result))


def test_stratified_split_query(spark, data_dir):
    result = splitting.stratified_split(spark, data_dir).toPandas()
    passengers = brute_force.distinct(brute_force.read(data_dir, tables.PASSENGERS))
    assert_same_table(result, passengers[["passenger_id", "survived"]])
    totals = brute_force.split_counts(len(result))
    assert Counter(result.split) == totals
    for _, group in result.groupby("survived"):
        counts = Counter(group.split)
        assert set(zip(group.class_train, group.class_test)) == {
            (counts["train"], counts["test"])
        }
        assert abs(counts["train"] - totals["train"] * len(group) / len(result)) <= 0.5


def test_three_way_split_query(spark, data_dir):
    result = splitting.train_valid_test_split(spark, data_dir).toPandas()
    assert_same_table(
        result, brute_force.read(data_dir, tables.HOUSING)[["row_no", "price"]]
    )
    assert Counter(result.split) == brute_force.split_counts(
        len(result), with_valid=True
    )


def test_kfold_queries(spark, data_dir):
    scores = brute_force.read(data_dir, tables.STUDY)[["row_no", "exam_score"]]
    repeated = splitting.repeated_kfold_assign(spark, data_dir).toPandas()
    first, second = [
        rows.sort_values("row_no") for _, rows in repeated.groupby("repeat_no")
    ]
    assert_same_table(first, splitting.kfold_assign(spark, data_dir).toPandas())
    for rows in (first, second):
        assert_same_table(rows, scores)
        assert Counter(rows.fold) == expected_fold_sizes(len(scores))
    assert (first.fold.to_numpy() == second.fold.to_numpy()).mean() == pytest.approx(
        0.2, abs=0.06
    )
