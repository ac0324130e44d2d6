"""Parquet tables partitioned by batch number, so that writes are idempotent and safe to retry.

Each batch is the partition ``batch_no=N``. Readers see only committed batches, and reusing a batch
number overwrites that partition. A plain append would instead publish any files left behind by an
earlier, interrupted append. Each table supports one writer at a time.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, max_by, xxhash64

from tablewright.errors import NoRowsError
from tablewright.functions.names import column, quoted
from tablewright.operators.columns import nan_to_null, select_columns
from tablewright.sources.filesystem import Location
from tablewright.sources.outputs import OutputFolder

BATCH_NO = "batch_no"

# Largest incoming batch, in rows, whose 8-byte row hashes are broadcast.
MAX_BROADCAST_ROWS = 2_000_000
# Number of batches between full snapshots of an upsert table. Snapshots keep reads cheap.
SNAPSHOT_INTERVAL = 16


class AppendOnlyTable:
    """An append-only table with one partition per batch."""

    def __init__(self, output: OutputFolder, name: str):
        self.output = output
        self.name = name

    def batches(self) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        pattern = f"{self.output.path(self.name)}/{BATCH_NO}=*/_SUCCESS"
        markers = Location(self.output.spark, pattern).matches()
        return sorted(
            int(marker.split("/")[-2].partition("=")[2]) for marker in markers
        )

    def write(self, df: DataFrame, batch_no: int) -> None:
        self.output.write_table(f"{self.name}/{BATCH_NO}={batch_no}", df)

    def read(self) -> DataFrame:
        """Read all committed rows, including the ``batch_no`` partition column."""
        return self._read(self.batches())

    def _read(self, batches: Sequence[int]) -> DataFrame:
        root = self.output.path(self.name)
        if not batches:
            raise NoRowsError(f"Nothing has been written to {root} yet")
        paths = [f"{root}/{BATCH_NO}={batch_no}" for batch_no in batches]
        return self.output.spark.read.option("basePath", root).parquet(*paths)

    def insert_missing(
        self, df: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS
    ) -> None:
        """Append the distinct rows that are not already in the table as the next batch."""
        batches, columns = self.batches(), df.columns
        incoming_df = nan_to_null(df)
        new_df = incoming_df.distinct()
        if batches:
            existing_df = select_columns(self._read(batches), columns)
            if df.count() <= max_broadcast_rows:
                # Only existing rows whose hash matches an incoming row need to be shuffled.
                row_hash = xxhash64(*map(column, columns))
                hashes = broadcast(incoming_df.select(row_hash.alias("_hash")))
                existing_df = existing_df.join(
                    hashes, row_hash == col("_hash"), "left_semi"
                )
            join_condition = " AND ".join(
                f"new.{quoted(name)} <=> old.{quoted(name)}" for name in columns
            )
            new_df = new_df.alias("new").join(
                existing_df.alias("old"), expr(join_condition), "left_anti"
            )
        self.write(new_df, max(batches, default=-1) + 1)


class SnapshotTable(AppendOnlyTable):
    """A table where each batch is a full snapshot. Readers see the previous one during a write."""

    def read(self) -> DataFrame:
        """Read the latest committed snapshot."""
        return self._read(self.batches()[-1:]).drop(BATCH_NO)


class UpsertTable(AppendOnlyTable):
    """A merge-on-read table with one current row per key.

    An upsert writes only the changed rows, and a read returns the latest version of each key.
    Batches before the latest snapshot are never read again and may be expired.
    """

    def __init__(
        self,
        output: OutputFolder,
        name: str,
        keys: Sequence[str],
        snapshot_every: int = SNAPSHOT_INTERVAL,
    ):
        super().__init__(output, name)
        self.keys = keys
        self.snapshot_every = snapshot_every

    def write(self, df: DataFrame, batch_no: int) -> None:
        """Upsert rows by key."""
        prior_batches = self._since_snapshot(
            [batch for batch in self.batches() if batch < batch_no]
        )
        if prior_batches and batch_no % self.snapshot_every == 0:
            versions = self._read(prior_batches).unionByName(
                df.withColumn(BATCH_NO, lit(batch_no))
            )
            df = self._latest(versions)
        super().write(df, batch_no)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        batches = self._since_snapshot(self.batches())
        versions = self._read(batches)
        return self._latest(versions) if len(batches) > 1 else versions.drop(BATCH_NO)

    def _since_snapshot(self, batches: list[int]) -> list[int]:
        last_snapshot = max(
            (batch for batch in batches if batch % self.snapshot_every == 0), default=0
        )
        return [batch for batch in batches if batch >= last_snapshot]

    def _latest(self, versions: DataFrame) -> DataFrame:
        value_cols = [
            name for name in versions.columns if name not in (*self.keys, BATCH_NO)
        ]
        latest_values = [
            max_by(column(name), BATCH_NO).alias(name) for name in value_cols
        ]
        return versions.groupBy(*map(quoted, self.keys)).agg(*latest_values)
