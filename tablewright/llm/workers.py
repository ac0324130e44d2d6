"""Python worker utilities for distributing this package and processing bounded Arrow batches."""

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tablewright.session import set_defaults
from tablewright.sources.shipping import distribute_package

T = TypeVar("T")

BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
LONG_WORD_LENGTH = 64
LONG_WORD_CACHE_BUDGET = 2**24


def prepare_workers(spark: SparkSession) -> None:
    """Distribute the package to workers and set the Arrow batch size unless already configured."""
    distribute_package(spark)
    set_defaults(spark, BATCH_SETTINGS)


def batch_column(
    func: Callable[[pa.Array], pa.Array], values: Column, return_type: str
) -> Column:
    """Apply ``func`` to batches of ``values`` as an Arrow UDF that returns ``return_type``."""
    prepare_workers(SparkSession.active())

    def compute(batch: pa.Array) -> pa.Array:
        return func(batch)

    return arrow_udf(compute, return_type)(values)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Map each non-empty batch to any number of rows, returned by ``func`` as a dict of columns."""
    prepare_workers(df.sparkSession)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (pa.record_batch(func(batch)) for batch in batches if batch.num_rows)

    return df.mapInArrow(compute, schema)


def memoize(func: Callable[[str], T], max_words: int) -> Callable[[str], T]:
    """Wrap ``func`` in an LRU cache whose memory use is bounded regardless of word length."""
    long_word_chars = 0

    @lru_cache(max_words)
    def lookup(word: str) -> T:
        nonlocal long_word_chars
        if len(word) > LONG_WORD_LENGTH:
            long_word_chars += len(word)
            if long_word_chars > LONG_WORD_CACHE_BUDGET:
                lookup.cache_clear()
                long_word_chars = len(word)
        return func(word)

    return lookup
