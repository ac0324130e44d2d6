"""Tests for salted joins, join hints, connected components, sampling and the solver."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from tablewright.llm.components import connected_components
from tablewright.llm.shuffles import hint_build_side, salted_join
from tablewright.llm.training import SampleLimits, labelled_sample, minimize
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.corpora import smallest_reachable


def test_salted_join_spreads_skewed_key_across_partitions(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", "32")
    skewed_df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    lookup_df = spark.range(0, 30_000, 2).selectExpr("id AS key", "id + 1 AS value")
    joined_df = salted_join(skewed_df, lookup_df, "key", spread_by="id", how="left")
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))
    assert (
        max(n for _, n in joined_df.groupBy(spark_partition_id()).count().collect())
        < 2_500
    )


def test_build_side_is_broadcast_only_within_row_limit(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    for max_rows, join_strategy in ((10, "BroadcastHashJoin"), (9, "ShuffledHashJoin")):
        joined_df = spark.range(100).join(
            hint_build_side(spark.range(10), max_rows), "id"
        )
        assert join_strategy in get_physical_plan(joined_df)


def test_finds_connected_components_across_many_shards(frame):
    rng = random.Random(1)
    path_nodes = rng.sample(range(-500, 500), 200)
    star_edges = [(2**62, leaf) for leaf in range(1_000, 1_300)]
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *star_edges,
        *star_edges[:5],
        (7_000, 7_000),
        (8_001, 8_000),
    ]
    rng.shuffle(edges)
    roots = smallest_reachable({node for edge in edges for node in edge}, edges)
    components_df = connected_components(frame(edges, "a long, b long"), shard_links=60)
    assert_same_rows(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )


def test_sample_respects_limits_and_balances_rare_labels(spark):
    docs_df = spark.range(5_000).selectExpr("id AS doc_id", "repeat('ab ', 10) AS text")
    labels_df = docs_df.selectExpr("doc_id", "doc_id < 30 AS label")
    with labelled_sample(
        docs_df, labels_df, SampleLimits(100, 10**6), balanced=True
    ) as sample_df:
        label_counts = dict(sample_df.groupBy("label").count().collect())
    assert label_counts[True] == 30 < label_counts[False] <= 70
    with labelled_sample(
        docs_df.union(docs_df), labels_df, SampleLimits(100, 310)
    ) as sample_df:
        assert sample_df.select("doc_id").distinct().count() == sample_df.count() == 10


def test_solver_satisfies_lasso_optimality_conditions():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(80, 20))
    y = x[:, :3] @ [2, -1, 0.5] + rng.normal(size=80) / 10

    def objective(w):
        return np.sum((x @ w - y) ** 2) / 2, x.T @ (x @ w - y)

    w = minimize(objective, np.zeros(20), l1=5.0, tolerance=1e-14)
    assert list(np.flatnonzero(w)) == [0, 1, 2]
    assert objective(w)[1][:3] == pytest.approx(-5 * np.sign(w[:3]), abs=1e-4)
    assert np.abs(objective(w)[1][3:]).max() <= 5
