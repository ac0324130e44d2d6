"""Materialize intermediate results in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tablewright.sources.filesystem import Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame], DataFrame]

_MATERIALIZED_LOCATIONS: WeakKeyDictionary[DataFrame, Location] = WeakKeyDictionary()


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablewright-"))
    return sc.getCheckpointDir()


def enable_checkpoints(spark: SparkSession) -> None:
    """Set the checkpoint directory so that iterative MLlib algorithms can truncate lineage."""
    scratch_dir = get_scratch_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(scratch_dir)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/tablewright/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a Parquet table that is deleted on ``release`` or application exit.

    Unlike a cache, the table survives executor loss and uses no memory. Unlike a checkpoint,
    it supports column pruning on later reads.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "stage")
    df.write.mode("errorifexists").parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _MATERIALIZED_LOCATIONS[materialized_df] = Location(spark, path)
    _MATERIALIZED_LOCATIONS[materialized_df].remove_on_exit()
    return materialized_df


def release(*tables: DataFrame) -> None:
    """Delete tables returned by ``materialize``. Call this only after their last read.

    Any other DataFrame is ignored, even one derived from a materialized table.
    """
    for table in tables:
        if location := _MATERIALIZED_LOCATIONS.pop(table, None):
            location.remove()


@contextmanager
def released(table: DataFrame) -> Iterator[DataFrame]:
    """Yield a materialized table and release it when the context exits."""
    try:
        yield table
    finally:
        release(table)


@contextmanager
def temporary_tables() -> Iterator[Materializer]:
    """Yield a ``materialize`` wrapper whose tables are released when the context exits."""
    tables = []

    def materialize_and_track(df: DataFrame) -> DataFrame:
        table = materialize(df)
        tables.append(table)
        return table

    try:
        yield materialize_and_track
    finally:
        release(*tables)
