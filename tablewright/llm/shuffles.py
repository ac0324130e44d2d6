"""Helpers for skew-tolerant joins and for materializing DataFrames with shuffle file cleanup."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tablewright.sources.scratch import materialize

CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_BROADCAST_ROWS = 1_000_000
MAX_HOT_KEYS = 100_000
MIN_HOT_KEY_ROWS = 64
HOT_KEY_SPLITS_PER_TASK = 4


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def enabled(spark: SparkSession, setting: str) -> Iterator[None]:
    """Temporarily enable a boolean session config, restoring its previous value on exit."""
    previous_value = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(setting, previous_value)


def materialize_and_cleanup(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and have Spark delete its upstream shuffle files immediately."""
    with enabled(df.sparkSession, CLEANUP_SETTING):
        return materialize(df)


def hint_build_side(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint ``df`` as the build side of a hash join, so that document texts are never sorted.

    ``df`` should be materialized and have fixed-width rows. It is counted, and broadcast if it has
    at most ``max_rows`` rows. Otherwise a shuffle hash join is used.
    """
    return broadcast(df) if df.count() <= max_rows else df.hint("shuffle_hash")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: str,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per key, salting hot keys to handle skew.

    A key is hot if its row count exceeds the split size, a fraction of the average rows per task.
    Hot keys are salted by hashing the ``spread_by`` column, with one salt per split. There are
    fewer than ``MAX_HOT_KEYS`` of them, which bounds the size of the broadcast. Pass precomputed
    ``counts`` (key, count) to avoid counting the rows again.
    """
    if counts is None:
        counts = df.groupBy(key).count()
        total_rows = df.count()
    else:
        total_rows = counts.agg(F.sum("count")).first()[0] or 0
    n_splits = min(
        HOT_KEY_SPLITS_PER_TASK * get_shuffle_partitions(df.sparkSession), MAX_HOT_KEYS
    )
    split_size = max(MIN_HOT_KEY_ROWS, math.ceil(total_rows / n_splits))
    hot_keys = counts.filter(col("count") > split_size)
    hot_keys = broadcast(
        hot_keys.select(key, ceil(col("count") / split_size).alias("_n_salts"))
    )

    n_salts = coalesce("_n_salts", lit(1))
    salted_df = df.join(hot_keys, key, "left").withColumn(
        "_salt", pmod(xxhash64(spread_by), n_salts)
    )
    replicated_df = lookup_df.join(hot_keys, key, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_n_salts", "_salt")
