"""Tests that high-cardinality aggregations scale by task count rather than task size."""

import re
from contextlib import ExitStack

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, spark_partition_id

from tablewright import task_sizes
from tablewright.operators.duplicates import materialize_distinct
from tablewright.queries import cleaning, jobs, tables
from tablewright.task_sizes import bounded_tasks
from tests.comparing import assert_same_rows, recorded_plans

DEDUP_KEY = "passenger_id"
COLUMN_INDEX_KEY = "column_no"


def get_spark_settings(spark):
    return {key: spark.conf.getAll.get(key) for key in task_sizes.CONF_KEYS}


def max_group_size(df, key):
    return (
        df.select(key.alias("key"))
        .groupBy("key")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


@pytest.mark.parametrize("n_rows", [4_000, 24_000])
def test_rows_per_task_stay_bounded_as_table_grows(
    spark, tmp_path, configure, monkeypatch, n_rows
):
    monkeypatch.setattr(task_sizes, "CELLS_PER_TASK", 1_000)
    monkeypatch.setattr(task_sizes, "SHUFFLED_BYTES_PER_TASK", 1_000)
    configure("spark.sql.files.openCostInBytes", "1")
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    path = str(tmp_path / "rows")
    ids_df = spark.range(n_rows, numPartitions=n_rows // 250)
    ids_df.selectExpr("id", "md5(string(id)) AS t").write.parquet(path)
    df = spark.read.parquet(path)

    with bounded_tasks(df):
        assert max_group_size(df, spark_partition_id()) <= 750
    distinct_df = materialize_distinct(df)
    assert max_group_size(distinct_df, input_file_name()) <= 750
    assert distinct_df.count() == n_rows


def test_overlapping_contexts_restore_settings_on_last_exit(spark, monkeypatch):
    monkeypatch.setattr(task_sizes, "CELLS_PER_TASK", 1)
    original_settings = get_spark_settings(spark)
    with pytest.raises(InterruptedError), ExitStack() as outer_stack:
        outer_stack.enter_context(bounded_tasks(spark.range(900)))
        with bounded_tasks(spark.range(600)):
            outer_stack.close()
            assert spark.conf.get(task_sizes.SHUFFLE_PARTITIONS_KEY) == "900"
            raise InterruptedError
    assert get_spark_settings(spark) == original_settings


def test_bounded_tasks_preserves_smaller_configured_partition_size(spark, configure):
    configure(task_sizes.ADVISORY_PARTITION_SIZE_KEY, "1m")
    original_settings = get_spark_settings(spark)
    for n_rows in (0, 10):
        with bounded_tasks(spark.range(n_rows)):
            assert get_spark_settings(spark) == original_settings
    assert get_spark_settings(spark) == original_settings


@pytest.mark.parametrize(
    ("query", "key", "step"),
    [
        (cleaning.impute_mode, DEDUP_KEY, "full_name"),
        (cleaning.impute_mode, COLUMN_INDEX_KEY, "min_by(value_text"),
        (cleaning.clean_table, DEDUP_KEY, "full_name"),
        (jobs.preprocess_passengers, DEDUP_KEY, "full_name"),
        (jobs.preprocess_passengers, COLUMN_INDEX_KEY, "min_by(value_text"),
        (jobs.preprocess_all_datasets, DEDUP_KEY, "full_name"),
        (jobs.preprocess_all_datasets, COLUMN_INDEX_KEY, "count(value_text"),
    ],
)
def test_aggregation_shuffle_partitions_scale_with_table_size(
    spark, odd_dir, monkeypatch, query, key, step
):
    def run_query():
        with recorded_plans(spark) as plans:
            result_df = query(spark, odd_dir)
        plan_text = "\n".join(
            plan for plan in plans if step in plan and "full_name" in plan
        )
        partition_counts = re.findall(
            rf"hashpartitioning\({key}#.*, (\d+)\), ENSURE", plan_text
        )
        return result_df.collect(), min(map(int, partition_counts))

    expected, baseline_partitions = run_query()
    n_rows = tables.load(spark, odd_dir, tables.PASSENGERS).count()
    monkeypatch.setattr(task_sizes, "CELLS_PER_TASK", n_rows // 20)
    actual, scaled_partitions = run_query()
    assert scaled_partitions > baseline_partitions
    assert_same_rows(actual, expected)
