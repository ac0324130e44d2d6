"""Tests for holdout evaluation, cross-validation and learning curves against reference fits."""

from collections import Counter

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from tablewright.ml import selection
from tablewright.ml.trees import RandomForest
from tablewright.queries import evaluation, tables
from tablewright.queries.tables import SCORE_PROBLEM
from tests import brute_force
from tests.brute_force import regression_metrics, predictions, r_squared
from tests.comparing import assert_same_rows, assert_same_table


def join_features(result, data_dir):
    rows = brute_force.load_modelling_rows(data_dir)
    assert_same_table(result.drop_duplicates("row_no"), rows[["row_no", "exam_score"]])
    return result.merge(rows)


def test_baseline_is_fitted_on_train_split_only(spark, data_dir):
    result = join_features(
        evaluation.holdout_baseline(spark, data_dir).toPandas(), data_dir
    )
    train = result[result.split == "train"]
    test = result[result.split == "test"]
    assert Counter(result.split) == brute_force.split_counts(len(result))
    assert train[["prediction", "residual"]].isna().all(axis=None)
    assert list(test.prediction) == pytest.approx(predictions(train, test))
    assert list(test.residual) == pytest.approx(list(test.exam_score - test.prediction))
    assert set(result.baseline_mae) == {np.round(test.residual.abs().mean(), 2)}


@pytest.mark.parametrize(
    ("query", "model", "repeats"),
    [
        (evaluation.cross_val_r2, "linear", 1),
        (evaluation.repeated_cross_val_r2, "polynomial", 2),
    ],
)
def test_cross_validation_uses_out_of_fold_predictions(
    spark, data_dir, query, model, repeats
):
    result = join_features(query(spark, data_dir).toPandas(), data_dir)
    scores = []
    for _, rows in result.groupby(result.get("repeat_no", np.zeros(len(result)))):
        assert list(rows.groupby("fold").size()) == list(
            map(len, np.array_split(rows.index, 5))
        )
        for fold, test in rows.groupby("fold"):
            expected = predictions(rows[rows.fold != fold], test, model)
            scores.append(r_squared(test.exam_score, expected))
            assert list(test.prediction) == pytest.approx(expected)
            assert list(test.fold_r2.unique()) == pytest.approx(scores[-1:])
    assert len(scores) == 5 * repeats
    assert list(result.mean_r2.unique()) == pytest.approx([np.mean(scores)])


def test_linear_models_are_compared_on_contiguous_folds(spark, data_dir):
    folds = brute_force.contiguous_folds(brute_force.load_modelling_rows(data_dir))
    expected = [
        (
            model,
            fold,
            *regression_metrics(test.exam_score, predictions(train, test, model)),
        )
        for model in brute_force.LINEAR_MODELS
        for fold, (train, test) in enumerate(folds)
    ]
    assert_same_rows(evaluation.compare_linear_models(spark, data_dir), expected, 1e-7)


def test_r2_is_one_for_exactly_predicted_constant_fold(spark, small_dir, tmp_path):
    rows = brute_force.load_modelling_rows(small_dir).assign(exam_score=70)
    rows.to_parquet(tmp_path / f"{tables.STUDY}.parquet", index=False)
    scores_df = evaluation.compare_linear_models(spark, str(tmp_path))
    assert {row.r2 for row in scores_df.collect()} == {1}


def test_linear_learning_curve(spark, data_dir):
    expected = brute_force.linear_learning_curve(
        brute_force.load_modelling_rows(data_dir)
    )
    assert_same_rows(evaluation.learning_curve_linear(spark, data_dir), expected, 1e-7)


def test_forest_validation_r2_improves_with_train_size(spark, odd_dir):
    df = tables.materialize_study_records(spark, odd_dir)
    forest = RandomForest(**SCORE_PROBLEM.params, numTrees=10)
    small, full = selection.learning_curve(
        df, SCORE_PROBLEM, forest, shares=(0.1, 1)
    ).collect()
    assert small.valid_r2 < full.valid_r2 < full.train_r2


def test_forest_learning_curve_has_higher_train_r2_than_linear(spark, odd_dir):
    curve = evaluation.learning_curve_forest(spark, odd_dir).toPandas()
    linear_curve = brute_force.linear_learning_curve(
        brute_force.load_modelling_rows(odd_dir)
    )
    size_numbers, train_sizes, train_r2, valid_r2 = zip(*linear_curve)
    assert (tuple(curve.size_no), tuple(curve.train_size)) == (
        size_numbers,
        train_sizes,
    )
    assert (curve.train_r2 > train_r2).all()
    assert curve.valid_r2.iloc[-1] > max(curve.valid_r2.iloc[0], valid_r2[-1] - 0.05)


def test_evaluate_model_uses_shared_holdout_and_folds(spark, odd_dir):
    folds = join_features(
        evaluation.repeated_cross_val_r2(spark, odd_dir).toPandas(), odd_dir
    )
    scores = [
        regression_metrics(
            test.exam_score, predictions(rows[rows.fold != fold], test, "ridge")
        )
        for _, rows in folds.groupby("repeat_no")
        for fold, test in rows.groupby("fold")
    ]
    r2 = [metrics[4] for metrics in scores]
    expected = ("ridge", *np.round([*scores[0], np.mean(r2[:5]), np.mean(r2)], 2))
    assert_same_rows(evaluation.evaluate_model(spark, odd_dir), [expected])


def test_compare_models_supports_mllib_estimators_and_custom_holdout(spark, odd_dir):
    assembler = VectorAssembler(inputCols=brute_force.FEATURES, outputCol="features")
    models = {
        "own": selection.linear_models(SCORE_PROBLEM)["linear"],
        "mllib": Pipeline(stages=[assembler, LinearRegression(labelCol="exam_score")]),
    }
    df = tables.materialize_study_records(spark, odd_dir)
    comparison = selection.compare_models(
        df,
        SCORE_PROBLEM,
        models,
        test_share=0.3,
        folds=2,
        repeats=1,
        metric="mae",
        places=5,
    )
    own_scores, mllib_scores = comparison.table.drop(
        "model_no", "model", "is_best"
    ).collect()
    assert own_scores == mllib_scores and comparison.best_name == "own"
    n_test_rows = comparison.rows.where("split = 'test'").count()
    assert own_scores.n_test == n_test_rows == -(-df.count() * 3 // 10)


def test_residuals_are_computed_from_best_model(spark, data_dir):
    result = join_features(
        evaluation.best_model_residuals(spark, data_dir).toPandas(), data_dir
    )
    train = result[result.split == "train"]
    test = result[result.split == "test"]
    [best_model] = set(result.model)
    best_r2 = round(r_squared(test.exam_score, test.prediction), 2)
    for model in brute_force.LINEAR_MODELS:
        assert best_r2 >= round(
            r_squared(test.exam_score, predictions(train, test, model)), 2
        )
        if model == best_model:
            assert list(result.prediction) == pytest.approx(
                predictions(train, result, model)
            )
    assert list(result.residual) == pytest.approx(
        list(result.exam_score - result.prediction)
    )
