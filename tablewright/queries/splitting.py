"""Deterministic train/test splits and cross-validation folds with exact sizes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count_if

from tablewright.operators import splits
from tablewright.operators.columns import ROW_NO
from tablewright.operators.duplicates import materialize_distinct
from tablewright.operators.splits import SPLIT, TEST, TRAIN, VALID_FRACTION
from tablewright.queries.tables import (
    HOUSING,
    PASSENGER_KEY,
    SCORE,
    STUDY,
    load_distinct_passengers,
    load,
)


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the deduplicated study records into 80% 'train' and 20% 'test'."""
    return splits.with_split(materialize_distinct(load(spark, data_dir, STUDY)), ROW_NO)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the passengers, stratified by ``survived``, and add train/test counts per class."""
    passengers = load_distinct_passengers(spark, data_dir, ["survived"])
    split_df = splits.with_stratified_split(passengers, PASSENGER_KEY, "survived")
    # Safe to broadcast: the split has already checked that there are few classes.
    class_counts = split_df.groupBy("survived").agg(
        *[
            count_if(col(SPLIT) == split).alias(f"class_{split}")
            for split in (TRAIN, TEST)
        ]
    )
    joined_df = split_df.join(broadcast(class_counts), "survived")
    return joined_df.select(*split_df.columns, "class_train", "class_test")


def train_valid_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the housing prices into 60% 'train', 20% 'valid' and 20% 'test'."""
    housing = load(spark, data_dir, HOUSING).select(ROW_NO, "price")
    return splits.with_split(housing, ROW_NO, valid_share=VALID_FRACTION)


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study record's score and its assignment to one of five shuffled folds."""
    return splits.with_folds(load(spark, data_dir, STUDY).select(ROW_NO, SCORE), ROW_NO)


def repeated_kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study record's score and fold for two independently shuffled repeats."""
    folds_df = splits.with_repeated_folds(load(spark, data_dir, STUDY), ROW_NO)
    return folds_df.select(ROW_NO, "repeat_no", SCORE, "fold")


def ordered_kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the study records in source order and assign them to five contiguous folds."""
    return splits.with_ordered_folds(
        load(spark, data_dir, STUDY).select(ROW_NO), ROW_NO
    )
