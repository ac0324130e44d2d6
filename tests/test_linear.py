"""Tests for linear models against reference solutions computed directly from the rows."""

import numpy as np
import pandas as pd
import pytest

from tablewright.errors import DataError, ConvergenceError, NoRowsError
from tablewright.ml import linear
from tablewright.ml.cross_products import CrossProducts
from tablewright.ml.linear import ElasticNet, Lasso, LeastSquares
from tablewright.queries import regression, tables
from tests import brute_force
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def fit(frame):
    def fit_model(estimator_cls, x, y, **params):
        feature_cols = [f"x{i}" for i in range(x.shape[1])]
        df = frame(
            np.column_stack([x, y]),
            ", ".join(f"{name} double" for name in [*feature_cols, "y"]),
        )
        return estimator_cls(inputCols=feature_cols, labelCol="y", **params).fit(df)

    return fit_model


def get_coefficients(model):
    return [model.get("intercept"), *model.get("slopes").values()]


@pytest.mark.parametrize("name", brute_force.LINEAR_MODELS)
def test_coefficients_match_reference_solution(spark, data_dir, name):
    rows = brute_force.load_modelling_rows(data_dir)
    result = getattr(regression, f"{name}_regression")(spark, data_dir).toPandas()
    assert list(result.coefficient) == pytest.approx(
        brute_force.coefficients(rows, name), 1e-7
    )
    r2 = brute_force.r_squared(
        rows.exam_score, brute_force.predictions(rows, rows, name)
    )
    assert_same_rows(result[["n_rows", "r2"]].drop_duplicates(), [(len(rows), r2)])


def test_polynomial_terms_are_named_by_their_factors():
    names = LeastSquares(inputCols=["a", "b"], labelCol="y", degree=3).term_names()
    assert names == ["a", "b", "a^2", "a*b", "b^2", "a^3", "a^2*b", "a*b^2", "b^3"]


@pytest.mark.parametrize("n", [1, 3, 200])
def test_rank_deficient_fit_returns_minimum_norm_solution(fit, n):
    rng = np.random.default_rng(n)
    a, b = rng.integers(0, 50, (2, n))
    x = np.column_stack([a, 100 * a, b, a - b, np.full(n, 0.1)])
    y = a + rng.normal(size=n)
    expected = brute_force.least_squares(x, y)
    assert get_coefficients(fit(LeastSquares, x, y)) == pytest.approx(
        expected, 1e-7, 1e-9
    )


def test_fit_is_numerically_stable_with_large_offsets(fit):
    steps = np.arange(100.0)
    model = fit(LeastSquares, (1e12 + steps)[:, None], 3 * steps)
    assert (model.get("slopes")["x0"], model.get("r2")) == pytest.approx((3, 1))


def test_least_squares_handles_many_features(fit):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 120))
    y = rng.normal(size=300)
    expected = brute_force.least_squares(x, y)
    assert get_coefficients(fit(LeastSquares, x, y)) == pytest.approx(expected)


def test_constant_target_is_fitted_exactly(fit):
    model = fit(Lasso, np.arange(30.0)[:, None], np.full(30, 0.1))
    assert (*get_coefficients(model), model.get("r2")) == pytest.approx((0.1, 0, 1))


def test_lasso_shrinks_irrelevant_feature_to_zero(fit):
    x = np.random.default_rng(2).normal(size=(200, 2))
    slopes = fit(Lasso, x, 2 * x[:, 0], alpha=0.5).get("slopes")
    assert slopes["x1"] == 0 < slopes["x0"] < 2


def assert_optimal(model, x, y, alpha, l1_ratio):
    """Assert that the slopes satisfy the KKT optimality conditions for the penalised loss."""
    intercept, *slopes = get_coefficients(model)
    neg_gradient = x.T @ (y - intercept - x @ slopes) / len(y) - alpha * (
        1 - l1_ratio
    ) * np.array(slopes)
    active_set = np.flatnonzero(slopes)
    l1_penalty = alpha * l1_ratio
    assert neg_gradient[active_set] == pytest.approx(
        l1_penalty * np.sign(slopes)[active_set], abs=1e-5
    )
    assert np.abs(neg_gradient).max() <= l1_penalty + 1e-5


@pytest.mark.parametrize("l1_share", [1.0, 0.5])
def test_penalised_fits_converge_on_nearly_collinear_features(fit, l1_share):
    rng = np.random.default_rng(0)
    a = rng.normal(0, 10_000, 2_000)
    delta = rng.normal(0, 10, 2_000)
    x = np.column_stack([a, a + delta])
    y = delta + rng.normal(size=2_000)
    model = fit(ElasticNet, x, y, l1Share=l1_share)
    assert_optimal(model, x, y, 0.1, l1_share)
    assert model.get("r2") > 0.98


@pytest.mark.parametrize("n_rows", [3, 8, 200])
def test_lasso_converges_on_linearly_dependent_features(spark, n_rows):
    for seed in range(60):
        rng = np.random.default_rng(seed)
        x = rng.normal(size=(n_rows, 5)) @ rng.integers(-2, 3, (5, 12))
        y = x[:, 0] + rng.normal(size=n_rows)
        xy = np.column_stack([x, y])
        products = CrossProducts(n_rows, xy.mean(axis=0), np.cov(xy.T, ddof=0) * n_rows)
        assert_optimal(
            Lasso(inputCols=list("abcdefghijkl")).solve(products), x, y, 0.1, 1
        )


def test_fit_raises_when_solver_does_not_converge(fit, monkeypatch):
    monkeypatch.setattr(linear, "_STEPS_PER_TERM", 0)
    with pytest.raises(ConvergenceError):
        fit(Lasso, np.arange(30.0)[:, None], np.arange(30.0))


def test_sparse_and_dense_dummies_give_same_predictions(spark):
    df = spark.range(90).selectExpr(
        "nullif(id, 5) AS x",
        "id % 3 = 0 AS p",
        "id % 4 = 0 AS q",
        "array_compact(array(if(p, 'p', NULL), if(q, 'q', NULL), 'unknown')) AS listed",
        "sin(id) + id % 3 AS y",
    )
    dense = LeastSquares(inputCols=["x", "p", "q"], labelCol="y").fit(df)
    sparse = LeastSquares(
        inputCols=["x"], dummies=["p", "q"], listCol="listed", labelCol="y"
    )
    assert_same_rows(sparse.fit(df).transform(df), dense.transform(df))


def test_fit_raises_without_complete_rows(fit):
    with pytest.raises(NoRowsError):
        fit(LeastSquares, np.array([[np.nan]]), np.array([1.0]))


def test_fit_raises_on_infinite_value(fit):
    with pytest.raises(DataError, match="infinite"):
        fit(LeastSquares, np.array([[1.0], [np.inf]]), np.array([1.0, 2.0]))


def test_saved_model_scores_new_data(spark, data_dir):
    exams = brute_force.read(data_dir, tables.EXAMS)
    predicted = brute_force.predictions(
        brute_force.load_modelling_rows(data_dir), exams, "polynomial"
    )
    expected = exams[["student_id", "exam_score"]].assign(prediction=predicted)
    assert_same_rows(regression.score_with_saved_model(spark, data_dir), expected, 1e-7)


def test_price_regression_uses_cleaned_numeric_and_dummy_features(spark, data_dir):
    housing = brute_force.clean_table(
        brute_force.read(data_dir, tables.HOUSING).dropna(subset="price")
    )
    x = pd.get_dummies(housing.iloc[:, 2:], drop_first=True).astype(float)
    coefficients = brute_force.least_squares(x.to_numpy(), housing.price.to_numpy())
    r2 = brute_force.r_squared(
        housing.price, coefficients[0] + x.to_numpy() @ coefficients[1:]
    )
    expected = [
        (*term, len(housing), r2)
        for term in zip(["intercept", *x.columns], coefficients)
    ]
    assert_same_rows(
        regression.housing_price_regression(spark, data_dir), expected, 1e-7
    )
