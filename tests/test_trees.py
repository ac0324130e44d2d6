"""Tests for the held-out accuracy and invariants of tree-based models."""

import math
from collections import Counter
from functools import partial
from itertools import product

import numpy as np
import pytest
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor
from pyspark.sql.functions import desc, expr

from tablewright.errors import NoRowsError
from tablewright.ml import forest, trees
from tablewright.ml.evaluation import ProblemSpec
from tablewright.ml.selection import compare_models
from tablewright.ml.tree_stages import FEATURES_COL, FeatureAssembler
from tablewright.ml.trees import DecisionTree, GradientBoosting, RandomForest
from tablewright.queries import regression
from tablewright.session import run_concurrently
from tablewright.sources.scratch import temporary_tables
from tests import brute_force
from tests.comparing import assert_same_rows, assert_same_table

COLUMN_PARAMS = {"inputCols": ["a", "b.c"], "labelCol": "y"}
SMALL_MODELS = [
    DecisionTree(**COLUMN_PARAMS, maxDepth=4),
    RandomForest(**COLUMN_PARAMS, maxDepth=4, numTrees=5),
    GradientBoosting(**COLUMN_PARAMS, stages=3),
]


@pytest.fixture(scope="module")
def examples(spark):
    return spark.range(600).selectExpr(
        "id AS row_no",
        "id % 37 AS a",
        "sin(id) AS `b.c`",
        "id % 37 * sin(id) + cos(id * 7) AS y",
    )


@pytest.fixture(scope="module", params=["medium_dir", "odd_study_dir"])
def study_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def predicted(spark, study_dir):
    """Return the results of the three tree regression queries, keyed by model name."""
    results = run_concurrently(
        spark,
        lambda: regression.decision_tree_regression(spark, study_dir).toPandas(),
        lambda: regression.random_forest_regression(spark, study_dir).toPandas(),
        lambda: regression.gradient_boosting_regression(spark, study_dir).toPandas(),
    )
    return dict(zip(("tree", "forest", "boosting"), results))


@pytest.mark.parametrize(
    ("name", "lag"), [("tree", 0.3), ("forest", 0.05), ("boosting", 0.02)]
)
def test_trees_beat_linear_baseline_on_train_and_generalize(
    predicted, study_dir, name, lag
):
    rows = brute_force.load_modelling_rows(study_dir)
    assert_same_table(predicted[name], rows[["row_no", "exam_score"]])
    result = predicted[name].merge(rows)
    assert Counter(result.split) == brute_force.split_counts(len(rows))
    assert result.groupby(brute_force.FEATURES).prediction.nunique().max() == 1

    train = result[result.split == "train"]
    test = result[result.split == "test"]
    for subset, tolerance in ((train, 0), (test, lag)):
        linear_r2 = brute_force.r_squared(
            subset.exam_score, brute_force.predictions(train, subset)
        )
        assert (
            brute_force.r_squared(subset.exam_score, subset.prediction)
            > linear_r2 - tolerance
        )


def test_leaf_predicts_mean_of_training_labels(predicted):
    result = predicted["tree"]
    leaf_means = result[result.split == "train"].groupby("prediction").exam_score.mean()
    assert list(leaf_means) == pytest.approx(list(leaf_means.index))
    assert set(result.prediction) == set(leaf_means.index)


@pytest.mark.parametrize("estimator", SMALL_MODELS, ids=type)
def test_predictions_are_unchanged_by_row_order_and_save_load(
    examples, output, estimator
):
    output.write_model(
        "model", estimator.fit(examples.orderBy(desc("y")).repartition(3))
    )
    expected = estimator.fit(examples).transform(examples)
    assert expected.columns == [*examples.columns, "prediction"]
    assert_same_rows(output.read_model("model").transform(examples), expected)


@pytest.mark.parametrize("estimator", SMALL_MODELS, ids=type)
def test_rows_with_missing_features_are_skipped_in_fit_and_predict_null(
    examples, estimator
):
    df = examples.withColumn("a", expr("if(row_no < 10, double('NaN'), nullif(a, 36))"))
    unscored_df = estimator.fit(df).transform(df).where("prediction IS NULL")
    assert_same_rows(
        unscored_df.select("row_no"), zip([*range(10), *range(36, 600, 37)])
    )
    with pytest.raises(NoRowsError):
        estimator.fit(df.where("row_no < 10"))


@pytest.fixture(scope="module")
def crowded(spark):
    """Return skewed data with far more rows than bin combinations.

    A third of the rows fall into a single combination.
    """
    return spark.range(6_000).selectExpr(
        "id AS row_no",
        "if(id % 3 = 0, 0, id % 501) AS a",
        "if(id % 3 = 0, 0, sin(id)) AS `b.c`",
        "a * a * `b.c` / 500 + a + pmod(xxhash64(id), 70) AS y",
    )


@pytest.mark.parametrize(
    ("estimator", "on_rows"),
    [
        (SMALL_MODELS[0], partial(DecisionTreeRegressor, maxDepth=4)),
        (SMALL_MODELS[2], partial(GBTRegressor, maxDepth=3, maxIter=3, stepSize=0.05)),
    ],
    ids=type,
)
def test_fit_on_bin_aggregates_matches_row_level_fit(crowded, estimator, on_rows):
    model = estimator.fit(crowded, {estimator.maxBins: 16})
    binned_df = model.stages[0].transform(crowded)
    mllib_model = on_rows(featuresCol=FEATURES_COL, labelCol="y", maxBins=16).fit(
        binned_df
    )
    assert_same_rows(
        model.transform(crowded), mllib_model.transform(binned_df).drop(FEATURES_COL)
    )


def test_out_of_range_values_get_predictions(crowded, frame):
    values = (-math.inf, -1.0, 0.0, 1.5, 3.0, 1e9, math.inf, math.nan, None)
    unseen_df = frame(product(values, values), "a double, `b.c` double")
    predictions_df = (
        DecisionTree(**COLUMN_PARAMS, maxBins=16).fit(crowded).transform(unseen_df)
    )
    assert predictions_df.where("prediction IS NOT NULL").count() == 7 * 7


def test_forest_bootstraps_individual_rows_on_large_table(spark, output):
    n_rows = 140_000
    df = spark.range(n_rows).selectExpr("id % 2 AS a", "0 AS `b.c`", "id % 6 AS y")
    output.write_model(
        "trees", RandomForest(**COLUMN_PARAMS, numTrees=4).fit(df).stages[1]
    )
    roots_df = (
        output.read_table("trees/data")
        .where("nodeData.id = 0")
        .select("nodeData.rawCount")
    )
    sizes = [n for (n,) in roots_df.collect()]
    assert (
        sizes == pytest.approx([n_rows] * 4, abs=5 * math.sqrt(n_rows))
        and len(set(sizes)) == 4
    )


def test_forest_trains_on_bin_aggregates_instead_of_rows(crowded, monkeypatch):
    roots = []
    original_forest_model = trees.forest_model

    def forest_model_spy(spec, nodes_df):
        roots.extend(nodes_df.where("node = 1").collect())
        return original_forest_model(spec, nodes_df)

    monkeypatch.setattr(trees, "forest_model", forest_model_spy)
    monkeypatch.setattr(forest, "CELL_ROWS", 700)
    RandomForest(**COLUMN_PARAMS, numTrees=3, maxBins=8).fit(crowded)
    assert [root.weight for root in roots] == pytest.approx([6_000] * 3, rel=0.06)
    assert max(root.n_cells for root in roots) <= 8 * 8


def test_forest_is_independent_of_number_of_distributed_levels(crowded, monkeypatch):
    expected = SMALL_MODELS[1].fit(crowded).transform(crowded)
    monkeypatch.setattr(forest, "BRANCH_VALUES", 1)
    assert_same_rows(SMALL_MODELS[1].fit(crowded).transform(crowded), expected)


def test_forest_tree_matches_mllib_on_same_bootstrap_sample(crowded, frame):
    spec = forest.Forest(n_trees=1, max_depth=4, n_features=2, n_bins=16, seed=1)
    df = crowded.selectExpr(
        "array(int(a / 32), int(`b.c` * 7 + 7)) AS bins", "y * 1D AS label"
    )
    blocks = spec.resample(df, 6_000, 2)
    assembler = FeatureAssembler(inputCols=["a", "b"])
    cells = np.frombuffer(b"".join(row.block for row in blocks.collect()), spec._cell)
    sample = [
        (*bins.tolist(), total / weight, weight) for bins, (weight, total, _) in cells
    ]
    sample = assembler.transform(
        frame(sample, "a long, b long, label double, weight double")
    )
    expected = DecisionTreeRegressor(
        featuresCol=FEATURES_COL, weightCol="weight", maxDepth=4
    ).fit(sample)
    with temporary_tables() as store:
        actual = trees.forest_model(spec, spec.grow(blocks, 2, store))
    assert_same_rows(
        actual.transform(sample).drop(FEATURES_COL),
        expected.transform(sample).drop(FEATURES_COL),
    )


def test_predict_by_bin_combination_matches_row_level_predictions(crowded):
    df = crowded.selectExpr("row_no", "nullif(a, 7) AS a", "`b.c` > 0 AS `b.c`", "y")
    model = SMALL_MODELS[1].fit(df)
    assert_same_rows(trees.predict_by_bin_combination(model, df), model.transform(df))


def test_fits_run_concurrently_with_small_heap_and_large_table(spark, monkeypatch):
    monkeypatch.setattr(trees, "heap_size", lambda _: 750 * 2**20)
    expected = min(4, spark.sparkContext.defaultParallelism)
    assert trees.max_concurrent_fits(spark.range(10**8)) == expected


def test_forest_reuses_data_layout_across_folds(examples, monkeypatch):
    calls, original_fn = [], trees._laid_out
    monkeypatch.setattr(
        trees, "_laid_out", lambda *args: calls.append(args) or original_fn(*args)
    )
    problem = ProblemSpec(["a", "b.c"], "y")
    models = {"forest": SMALL_MODELS[1]}
    [scores] = compare_models(
        examples, problem, models, folds=3, repeats=1
    ).table.collect()
    assert len(calls) == 1 and scores.kfold_r2 > 0.8


@pytest.mark.parametrize("targets", [[71.0], [71.0, 74.0], [0.25, 0.375]])
def test_forest_predictions_stay_within_target_range_on_tiny_dataset(frame, targets):
    df = frame(
        [(i, 0, y) for i, y in enumerate(targets)], "a long, `b.c` long, y double"
    )
    for row in RandomForest(**COLUMN_PARAMS).fit(df).transform(df).collect():
        assert min(targets) <= row.prediction <= max(targets)


def test_boosting_stage_fits_residuals_scaled_by_learning_rate(frame):
    rows = [
        (0, 0, 0.0),
        (0, 1, 1.0),
        (0, 1, 3.0),
        (1, 0, 10.0),
        (1, 1, 12.0),
        (1, 1, 12.0),
    ]
    df = frame(rows, "a long, `b.c` long, y double")
    model = GradientBoosting(**COLUMN_PARAMS, stages=2, maxDepth=1).fit(df)
    expected = [(a, b, y, 10 * a + 4 / 3 + 0.1 * (2 * b - 4 / 3)) for a, b, y in rows]
    assert_same_rows(model.transform(df), expected)
