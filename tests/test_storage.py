"""Tests for output folders, intermediate tables, and append-only and upsert tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tablewright.plans.deliveries import merge_delivery
from tablewright.sources import scratch
from tablewright.sources.batch_tables import AppendOnlyTable, UpsertTable
from tablewright.sources.outputs import OutputFolder
from tests.comparing import assert_same_rows


def test_output_folder_rejects_directory_with_unmanaged_files(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        OutputFolder(spark, str(tmp_path))


@pytest.mark.parametrize("name", ["", "..", "../beside", "/root", "a/../..", "a*"])
def test_output_path_rejects_unsafe_names(output, name):
    with pytest.raises(ValueError, match="cannot name an output"):
        output.path(name)


def test_rerun_overwrites_output(spark, output):
    output.write_csv("numbers", spark.range(100))
    assert (
        OutputFolder(spark, output.root).write_csv("numbers", spark.range(1)).count()
        == 1
    )


def test_materialize_writes_to_scratch_dir(spark):
    materialized_df = scratch.materialize(spark.range(10))
    scratch_dir = scratch.get_scratch_dir(spark).removeprefix("file:")
    assert materialized_df.count() == 10
    assert all(scratch_dir in file for file in materialized_df.inputFiles())


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_dir_requires_checkpoint_dir_on_cluster(master):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(SimpleNamespace(conf={}, sparkContext=sc))
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=sc
    )
    assert scratch.get_scratch_dir(session) == "hdfs:///shared"


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_insert_missing_skips_duplicate_and_existing_rows(
    frame, output, broadcast_rows
):
    table = AppendOnlyTable(output, "rows")
    schema = "a string, b string"
    table.insert_missing(frame([("x", None), ("x", None)], schema), broadcast_rows)
    table.insert_missing(
        frame([("x", None), (None, "x"), ("X", None)] * 2, schema), broadcast_rows
    )
    assert_same_rows(table.read(), [("x", None, 0), (None, "x", 1), ("X", None, 1)])


def test_merge_delivery_is_idempotent_after_interrupted_write(spark, output):
    initial_df = spark.range(5)
    batch_df = spark.range(3, 8)
    expected = [(row_id, row_id >= 5) for row_id in range(8)]
    AppendOnlyTable(output, "rows").insert_missing(initial_df)
    # Simulate an interrupted write that left partial data but no success marker.
    partial_batch_dir = Path(output.path("rows/batch_no=1"))
    partial_batch_dir.mkdir()
    spark.range(5, 6).toPandas().to_parquet(partial_batch_dir / "part-0.parquet")

    assert_same_rows(merge_delivery(initial_df, batch_df, "rows", output), expected)
    assert_same_rows(merge_delivery(initial_df, batch_df, "rows", output), expected)


def test_upserts_are_consistent_across_snapshots_and_replays(frame, output):
    table = UpsertTable(output, "counts", ["name"], snapshot_every=2)
    expected = {}
    batches = [
        (0, {"a": 1, "b": 1}),
        (1, {"a": 2}),
        (2, {"c": 1}),
        (2, {"c": 1}),
        (3, {"b": 5}),
    ]
    for batch_no, updates in batches:
        table.write(frame(updates.items(), "name string, n long"), batch_no)
        expected |= updates
        assert_same_rows(table.read(), expected.items())
    assert not [file for file in table.read().inputFiles() if "batch_no=1" in file]
