"""LSM-style index of previously seen lines, stored as Parquet runs bucketed and sorted by hash."""

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.shuffles import (
    enabled,
    get_shuffle_partitions,
    materialize_and_cleanup,
)
from tablewright.sources.filesystem import Location

# Lets a sort-merge join use the existing order of single-file buckets instead of re-sorting them.
SORTED_SCAN_SETTING = "spark.sql.legacy.bucketedTableScan.outputOrdering"

_RUN_NAME = re.compile(r"level(\d+)-batches(\d+)to(\d+)-buckets(\d+)-(\w+)/_SUCCESS$")


@dataclass(frozen=True)
class SortedRun:
    """A table of (line_hash, doc_id) rows for the lines first seen in a range of batches."""

    level: int
    first_batch: int
    last_batch: int
    n_buckets: int
    attempt: str

    @property
    def name(self) -> str:
        batches = f"batches{self.first_batch}to{self.last_batch}"
        return f"level{self.level}-{batches}-buckets{self.n_buckets}-{self.attempt}"


class LineIndex:
    """Incremental index that finds the lines in each batch already owned by another document.

    A batch's hashes are anti-joined (sort-merge) against every run, and the remainder is written as
    a new level-0 run. Runs are bucketed to match the batch, so only the batch is shuffled and
    sorted. Once a level has ``fan_in`` runs, they are compacted into one run at the next level,
    which keeps the number of runs small.

    All state is stored in ``folder``, so a later application can resume from it. Incomplete runs
    left by a crash are ignored. Runs superseded by compaction are also ignored, and are deleted if
    this instance wrote them.
    """

    def __init__(self, spark: SparkSession, folder: str, fan_in: int = 4):
        if fan_in < 2:
            raise ValueError("Compaction needs a fan_in of at least 2")
        self._spark = spark
        self._folder = Location(spark, folder).uri
        self._fan_in = fan_in
        self._written: set[SortedRun] = set()
        self.runs = self._find_runs()
        self._n_buckets = (
            self.runs[0].n_buckets if self.runs else get_shuffle_partitions(spark)
        )

    @property
    def next_batch(self) -> int:
        return self.runs[-1].last_batch + 1 if self.runs else 0

    def add(self, occurrences: DataFrame, batch: int) -> DataFrame:
        """Index rows with line_hash and doc_id, and return the duplicates as a materialized table.

        A line is owned by the largest doc_id in the first batch that contains it. Batches are
        numbered from 0. Re-adding the latest batch, for example after a crash, is idempotent.
        """
        if batch == self.next_batch:
            self._compact()
            new_lines = occurrences.groupBy("line_hash").agg(
                F.max("doc_id").alias("doc_id")
            )
            if self._n_buckets != get_shuffle_partitions(self._spark) or not self.runs:
                new_lines = new_lines.repartition(self._n_buckets, "line_hash")
            for run in self.runs:
                new_lines = new_lines.join(
                    self._read(run).hint("merge"), "line_hash", "left_anti"
                )
            self.runs.append(self._write(new_lines, 0, batch, batch))
        elif batch != self.next_batch - 1 or batch < 0:
            raise ValueError(f"Batch {self.next_batch} is due, not batch {batch}")
        owners = self._read(self.runs[-1])
        return materialize_and_cleanup(
            occurrences.join(owners, ["line_hash", "doc_id"], "left_anti")
        )

    def discard(self) -> None:
        """Delete the runs written by this instance, to clean up an index used for a single job."""
        self._remove(self.runs)
        self.runs = self._find_runs()

    def _compact(self) -> None:
        while len(candidates := self.runs[-self._fan_in :]) == self._fan_in:
            if candidates[0].level != candidates[-1].level:
                return
            merged = self._spark.read.parquet(*map(self._path, candidates))
            merged = merged.repartition(self._n_buckets, "line_hash")
            run = self._write(
                merged,
                candidates[0].level + 1,
                candidates[0].first_batch,
                candidates[-1].last_batch,
            )
            self.runs[-self._fan_in :] = [run]
            self._remove(candidates)

    def _remove(self, runs: list[SortedRun]) -> None:
        for run in self._written.intersection(runs):
            Location(self._spark, self._path(run)).remove()

    def _path(self, run: SortedRun) -> str:
        return f"{self._folder}/{run.name}"

    def _find_runs(self) -> list[SortedRun]:
        markers = Location(self._spark, f"{self._folder}/level*/_SUCCESS").matches()
        matches = filter(None, map(_RUN_NAME.search, markers))
        committed_runs = [
            SortedRun(*map(int, match.groups()[:-1]), match.groups()[-1])
            for match in matches
        ]
        live_runs: list[SortedRun] = []
        for run in sorted(
            committed_runs, key=lambda run: (run.first_batch, -run.last_batch)
        ):
            if not live_runs or run.first_batch > live_runs[-1].last_batch:
                live_runs.append(run)
        return live_runs

    def _write(
        self, df: DataFrame, level: int, first_batch: int, last_batch: int
    ) -> SortedRun:
        """Write ``df`` as a new bucketed run.

        Spark can only read and write buckets through a catalog table, so one is created and then
        dropped immediately.
        """
        run = SortedRun(
            level, first_batch, last_batch, self._n_buckets, uuid.uuid4().hex
        )
        with enabled(self._spark, SORTED_SCAN_SETTING):
            writer = df.write.bucketBy(run.n_buckets, "line_hash").sortBy("line_hash")
            writer.saveAsTable(
                f"line_run_{run.attempt}", "parquet", path=self._path(run)
            )
        self._spark.sql(f"DROP TABLE line_run_{run.attempt}")
        self._written.add(run)
        return run

    def _read(self, run: SortedRun) -> DataFrame:
        table = f"line_run_{uuid.uuid4().hex}"
        path = re.sub(r"['\\]", r"\\\g<0>", self._path(run))
        self._spark.sql(
            f"CREATE TABLE {table} (line_hash BINARY, doc_id BIGINT) USING parquet "
            f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {run.n_buckets} BUCKETS "
            f"LOCATION '{path}'"
        )
        try:
            return self._spark.table(table)
        finally:
            self._spark.sql(f"DROP TABLE {table}")
