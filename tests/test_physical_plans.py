"""Physical plan tests for scan, shuffle and codegen issues that small datasets do not expose."""

import re
from functools import partial

import pytest

from tablewright.ml.trees import GradientBoosting
from tablewright.operators.columns import numeric_columns
from tablewright.operators.outliers import (
    iqr_outliers,
    trim_outliers,
    filter_within_fences,
    z_outliers,
)
from tablewright.operators.quantiles import Quartiles
from tablewright.operators.tidy import round_numbers
from tablewright.plans import model_selection
from tablewright.plans.cleaning import clean_table
from tablewright.queries import (
    cleaning,
    encoding,
    evaluation,
    features,
    jobs,
    profiling,
    regression,
    splitting,
    statistics,
    streams,
    tables,
)
from tablewright.session import HUGE_METHOD_LIMIT_BYTES
from tests.comparing import assert_same_rows, get_physical_plan, recorded_plans


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (profiling.preview_passengers, "LessThanOrEqual(passenger_id,"),
        (cleaning.filter_non_negative, "GreaterThanOrEqual(pclass,0)"),
        (cleaning.remove_outliers_iqr, "LessThanOrEqual(price,"),
        (statistics.iqr_outliers, "Or(LessThan(exam_score,"),
        (statistics.zscore_outliers, "Or(LessThan(exam_score,"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, small_dir, query, pushed):
    [filters] = re.findall(
        "PushedFilters: .*", get_physical_plan(query(spark, small_dir))
    )
    assert pushed in filters


@pytest.mark.parametrize("kind", ["tinyint", "bigint", "double"])
def test_boundary_values_are_not_outliers(spark, kind):
    df = spark.range(-4, 7).selectExpr(f"{kind}(id) AS x")
    for q3, lowest, highest in ((2, -3, 5), (1, -1, 2), (1e30, -4, 6)):
        stats = Quartiles(11, -4, 0, 0, q3, 6)
        inliers = range(lowest, highest + 1)
        assert_same_rows(filter_within_fences(df, {"x": stats}), zip(inliers))
        outliers = set(range(-4, 7)).difference(inliers)
        assert_same_rows(iqr_outliers(df, "x", stats).select("x"), zip(outliers))
    boundary_df = df.filter("abs(x) = 4")
    assert [
        z_outliers(boundary_df, "x", threshold).count() for threshold in (1, 1 - 1e-12)
    ] == [0, 2]


@pytest.mark.parametrize(
    "query",
    [
        statistics.describe_numeric,
        regression.lasso_regression,
        regression.housing_price_regression,
        evaluation.compare_linear_models,
        encoding.label_encode,
        splitting.stratified_split,
        streams.stream_exam_statistics,
        streams.stream_value_counts,
    ],
)
def test_intermediate_plans_avoid_unscalable_operators(spark, small_dir, query):
    with recorded_plans(spark) as plans:
        query(spark, small_dir)
    assert plans
    for plan in plans:
        assert not re.search(
            "EvalPython|Cartesian|NestedLoop|collect_list|percentile", plan
        )
        if "Exchange SinglePartition" in plan:
            assert "partial_" in plan and "Window" not in plan


@pytest.mark.parametrize(
    ("query", "read"),
    [
        (features.passenger_features, ["passenger_id", "full_name", "sibsp", "parch"]),
        (features.housing_price_features, ["row_no", "price", "area"]),
        (statistics.exam_zscores, ["student_id", "exam_score"]),
        (splitting.repeated_kfold_assign, ["row_no", "exam_score"]),
    ],
)
def test_row_wise_queries_prune_columns_and_avoid_shuffles(
    spark, small_dir, query, read
):
    plan = get_physical_plan(query(spark, small_dir))
    [schema] = re.findall("ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", schema) == read
    assert "Exchange" not in plan


@pytest.mark.parametrize("table", [tables.PASSENGERS, tables.HOUSING])
def test_clean_and_trim_codegen_stays_within_huge_method_limit(spark, small_dir, table):
    raw_df = tables.load(spark, small_dir, table)
    key_cols = raw_df.columns[:1]
    trimmed_df = round_numbers(
        trim_outliers(clean_table(raw_df, key_cols), numeric_columns(raw_df, key_cols))
    )
    [method_size] = re.findall(
        r"maxMethodCodeSize:(\d+)", get_physical_plan(trimmed_df, "codegen")
    )
    assert int(method_size) <= HUGE_METHOD_LIMIT_BYTES


@pytest.mark.parametrize(
    "query",
    [
        cleaning.clean_table,
        cleaning.impute_mode,
        jobs.preprocess_all_datasets,
        jobs.preprocess_passengers,
    ],
)
def test_modes_are_computed_without_sorting_distinct_values(spark, odd_dir, query):
    with recorded_plans(spark) as plans:
        query(spark, odd_dir)
    mode_plans = [plan for plan in plans if "min_by(value_text" in plan]
    assert mode_plans and not any("Sort" in plan for plan in mode_plans)


def test_model_selection_broadcast_joins_per_cell_forest_predictions(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(
        model_selection, "GradientBoosting", partial(GradientBoosting, stages=2)
    )
    with recorded_plans(spark) as plans:
        regression.select_price_model(spark, odd_dir)
    prediction_plan = next(plan for plan in plans if "AS forest_prediction" in plan)
    assert "BroadcastHashJoin [_cell" in prediction_plan
