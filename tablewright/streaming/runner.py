"""Start checkpointed streaming queries that can be stopped and resumed."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tablewright.session import set_defaults
from tablewright.sources.outputs import OutputFolder

# Some queries keep state for every distinct row or value. RocksDB keeps that state off the heap,
# and changelog checkpointing avoids uploading all of it after each micro-batch.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_stream(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output: OutputFolder,
    output_mode: str = "append",
    interval: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch and its ID to ``write_batch``, checkpointing in the output folder.

    After a restart, the last batch may be replayed with the same rows and ID, so the write must be
    idempotent. With an ``interval`` such as '1 minute' the query keeps running; without one it
    processes the available data and stops. Each query needs its own output folder.
    State is kept in RocksDB unless the session configures another state store provider.
    """
    set_defaults(stream.sparkSession, STATE_STORE_CONF)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", output.path("_checkpoint"))
        .trigger(**trigger)
        .foreachBatch(write_batch)
        .start()
    )


@contextmanager
def cached(batch: DataFrame) -> Iterator[None]:
    """Persist a micro-batch for reuse across actions and unpersist it when the context exits."""
    batch.persist()
    try:
        yield
    finally:
        batch.unpersist()
