"""Scale an aggregation's partition count with its input size to bound per-task memory.

Each task keeps its distinct grouping keys in a hash table, both before and after the shuffle.
Spark sizes partitions by compressed bytes, but high-cardinality keys take about ten times as much
space in memory.
"""

import math
import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CELLS_PER_TASK = 2_500_000
SHUFFLED_BYTES_PER_TASK = 16 * 2**20
# A shuffle creates one block per map/reduce task pair. Past this cap, tasks grow and may spill.
MAX_TASKS = 10_000

SCAN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
SHUFFLE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
CONF_KEYS = (SCAN_PARTITIONS_KEY, SHUFFLE_PARTITIONS_KEY, ADVISORY_PARTITION_SIZE_KEY)

_LOCK = threading.Lock()
_ACTIVE_CONTEXTS: Counter[SparkSession] = Counter()
_ORIGINAL_CONF: dict[SparkSession, dict[str, str | None]] = {}


@contextmanager
def bounded_tasks(df: DataFrame) -> Iterator[None]:
    """Temporarily size partitions so each task aggregates about ``CELLS_PER_TASK`` cells of ``df``.

    This triggers a count of ``df``. Partitions only ever shrink relative to the session's settings,
    and cannot be smaller than a Parquet row group. The settings also affect other threads that use
    the session, until the last active context exits and restores the original configuration.
    """
    spark = df.sparkSession
    n_tasks = min(math.ceil(df.count() * len(df.columns) / CELLS_PER_TASK), MAX_TASKS)
    with _LOCK:
        if not _ACTIVE_CONTEXTS[spark]:
            _ORIGINAL_CONF[spark] = {
                key: spark.conf.get(key, None) for key in CONF_KEYS
            }
        _ACTIVE_CONTEXTS[spark] += 1
    try:
        with _LOCK:
            _reduce_task_size(spark, n_tasks)
        yield
    finally:
        with _LOCK:
            _ACTIVE_CONTEXTS[spark] -= 1
            if not _ACTIVE_CONTEXTS[spark]:
                del _ACTIVE_CONTEXTS[spark]
                _restore_conf(spark, _ORIGINAL_CONF.pop(spark))


def _reduce_task_size(spark: SparkSession, n_tasks: int) -> None:
    conf = spark.conf
    default_parallelism = str(spark.sparkContext.defaultParallelism)
    fallbacks = {
        SCAN_PARTITIONS_KEY: conf.get(
            "spark.sql.leafNodeDefaultParallelism", default_parallelism
        ),
        SHUFFLE_PARTITIONS_KEY: conf.get("spark.sql.shuffle.partitions"),
    }
    for key, fallback in fallbacks.items():
        if int(conf.get(key, fallback)) < n_tasks:
            conf.set(key, n_tasks)
    parse_byte_size = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    )
    if parse_byte_size(conf.get(ADVISORY_PARTITION_SIZE_KEY)) > SHUFFLED_BYTES_PER_TASK:
        conf.set(ADVISORY_PARTITION_SIZE_KEY, SHUFFLED_BYTES_PER_TASK)


def _restore_conf(spark: SparkSession, settings: dict[str, str | None]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
