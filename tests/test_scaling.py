"""Tests for imputers, scalers and the feature pipeline."""

import math

import pytest
from pyspark.ml import Pipeline, PipelineModel

from tablewright.errors import EmptyColumnError, MissingColumnError
from tablewright.ml.imputers import MedianImputer, ModeImputer
from tablewright.ml.preprocessors import build_scaling_pipeline
from tablewright.ml.scalers import MinMaxScaler, RobustScaler, StandardScaler
from tablewright.ml.transforms import FeaturePipeline, LogIfNonNegative
from tablewright.plans.cleaning import clean_table
from tests.comparing import assert_same_rows


def fit_transform(estimator, df):
    return estimator.fit(df).transform(df)


def test_median_imputer_fills_null_and_nan_but_skips_all_null_column(frame):
    rows = [(1, 1.0, None), (2, math.nan, None), (None, 4.0, None)]
    imputed_df = fit_transform(
        MedianImputer(countCol="n"), frame(rows, "a long, b double, c long")
    )
    assert_same_rows(
        imputed_df, [(1, 1, None, 0), (2, 2.5, None, 1), (1.5, 4, None, 1)]
    )


def test_mode_imputer_fills_any_type_and_preserves_dtypes(frame):
    df = frame(
        [("", 2**60 + 1), ("", 2**60 + 1), ("a", 3), (None, None)], "t string, n long"
    )
    imputed_df = fit_transform(ModeImputer(inputCols=["t", "n"]), df)
    assert imputed_df.dtypes == df.dtypes
    assert_same_rows(imputed_df, [("", 2**60 + 1)] * 3 + [("a", 3)])


def test_missing_input_column_raises_with_column_name(frame):
    with pytest.raises(MissingColumnError, match="height"):
        StandardScaler(inputCols=["height"]).fit(frame([(1,)], "x long"))


@pytest.mark.parametrize(
    ("scaler", "center", "divisor"),
    [
        (StandardScaler, 4, math.sqrt(12.5)),
        (MinMaxScaler, 1, 9),
        (RobustScaler, 2.5, 3),
    ],
)
def test_scalers_ignore_missing_values_and_scale_constants_to_zero(
    frame, scaler, center, divisor
):
    rows = [(x, 0.1, None) for x in (1, 2, 3, 10)] + [(None, math.nan, None)]
    expected = [((x - center) / divisor, 0, None) for x in (1, 2, 3, 10)] + [
        (None,) * 3
    ]
    assert_same_rows(
        fit_transform(scaler(), frame(rows, "x long, c double, e long")), expected
    )


def test_pipeline_and_model_save_load_round_trip(frame, tmp_path):
    train_df = frame([(1.0,), (3.0,), (None,)], "`a.b` double")
    build_scaling_pipeline(["a.b"]).save(str(tmp_path / "pipeline"))
    Pipeline.load(str(tmp_path / "pipeline")).fit(train_df).save(
        str(tmp_path / "model")
    )
    new_df = frame([(4.0,), (None,)], "`a.b` double")
    scaled_df = PipelineModel.load(str(tmp_path / "model")).transform(new_df)
    assert_same_rows(scaled_df, [(2 / math.sqrt(2 / 3),), (0,)])


def test_log_transform_skips_columns_with_negative_or_missing_values(frame):
    df = frame([(0, 1, 1.0), (3, -1, math.nan)], "a long, b long, c double")
    assert LogIfNonNegative().fit(df).get("loggedCols") == ["a"]


def test_feature_pipeline_matches_sequential_stages(frame):
    rows = zip(
        [1, 2, 3, 10, 40], [0, 0, 0, 0, 5], [0, 0, 0, 2, 3], [0, 1, 1, 1, 1], [7] * 5
    )
    df = frame(rows, "spread long, rare long, skewed long, common long, constant long")
    steps = Pipeline(
        stages=[StandardScaler(), MinMaxScaler(), RobustScaler(), LogIfNonNegative()]
    )
    features_df = fit_transform(FeaturePipeline(), df).drop("category")
    assert_same_rows(features_df, fit_transform(steps, df))


def test_excluded_target_does_not_leak_into_features(frame):
    df = frame([(10, 1), (20, 2), (60, 4)], "price long, area long")
    assert "price_per_area" in fit_transform(FeaturePipeline(), df).columns
    features_df = fit_transform(FeaturePipeline(excludeCols=["price"]), df)
    assert_same_rows(
        features_df, [(10, -2 / 3, "Low"), (20, 0, "Low"), (60, 4 / 3, "High")]
    )


def test_clean_table_fits_imputers_before_normalizing_and_filtering(frame):
    rows = [(-1, -9, "b"), (-2, 1, "b"), (-3, 2, "A")]
    rows += [(-4, None, "a"), (-5, 8, " a"), (-6, 0, None)]
    df = frame(rows + rows[2:3] * 5, "id long, x long, t string")
    expected = [(-2, 1, "b"), (-3, 2, "a"), (-4, 1, "a"), (-5, 8, "a"), (-6, 0, "b")]
    assert_same_rows(clean_table(df, keys=["id"]), expected)


@pytest.mark.parametrize("kind", ["string", "double"])
def test_clean_table_raises_with_name_of_all_null_column(frame, kind):
    with pytest.raises(EmptyColumnError, match="hollow"):
        clean_table(frame([(1, None)], f"x long, hollow {kind}"))
