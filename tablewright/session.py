"""SparkSession setup for the CLI, and helpers that work with any session."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

HUGE_METHOD_LIMIT_BYTES = 8_000

# These must be set before Spark starts, so only the ``conf`` of ``build_session`` overrides them.
STARTUP_CONF = {
    # Recording the Python call site of every expression triples the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
# Defaults that apply only when the cluster configuration does not set them.
TUNING_CONF = {
    # The JVM does not JIT-compile larger methods, which makes wide scans ten times slower.
    "spark.sql.codegen.hugeMethodLimit": str(HUGE_METHOD_LIMIT_BYTES),
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Results do not depend on its configuration, so any session works."""
    builder = SparkSession.builder.appName("tablewright")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_CONF, **(conf or {})}).getOrCreate()
    set_defaults(spark, TUNING_CONF)
    return spark


def set_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    """Set each config key that the cluster or user has not already set."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def heap_size(spark: SparkSession) -> int:
    """Return the maximum heap size of the driver JVM in bytes."""
    return spark._jvm.java.lang.Runtime.getRuntime().maxMemory()


def small_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a small number of driver-side rows.

    Converting through Arrow produces a local relation, so Spark knows its size and can scan it
    without starting a Python worker.
    """
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], T], limit: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    The actions inherit the caller's job group and tags. If one fails, those that have not started
    are cancelled and its exception is raised.
    """
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=limit) as pool:
        return list(pool.map(lambda target: target(), targets))
