"""Least squares, ridge, lasso and elastic net regression on linear or polynomial terms.

Spark aggregates the cross-product matrix, and the coefficients are solved from it on the driver.
MLlib's ``LinearRegression`` takes the same approach, but rescans the data for every model and fold,
rescales penalties by the target's standard deviation, and resolves collinear features arbitrarily.
"""

import json
from collections.abc import Sequence

import numpy as np
from pyspark.ml import Model
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, coalesce, from_json, lit

from tablewright.errors import DataError, ConvergenceError, NoRowsError
from tablewright.functions.names import column
from tablewright.functions.numeric import number
from tablewright.ml.base import PREDICTION_COL, Regressor, Stage, param
from tablewright.ml.cross_products import (
    CrossProducts,
    compute_cross_products,
    with_dummies,
)
from tablewright.operators.features import polynomial_factors, polynomial_terms
from tablewright.session import small_table

COEFFICIENTS_SCHEMA = "term string, coefficient double, n_rows long, r2 double"

# Eigenvalues of the correlation matrix below this threshold indicate collinearity.
_COLLINEARITY_TOLERANCE = 1e-11
# Relative tolerance for floating-point error in the optimality check.
_OPTIMALITY_TOLERANCE = 1e-13
_STEPS_PER_TERM = 100


def weighted_sum(terms: Sequence[Column], weights: Sequence[Column | float]) -> Column:
    """Return the dot product, summed pairwise to keep the expression shallow for wide models."""
    if len(terms) <= 1:
        return terms[0] * weights[0] if terms else lit(0.0)
    mid = len(terms) // 2
    return weighted_sum(terms[:mid], weights[:mid]) + weighted_sum(
        terms[mid:], weights[mid:]
    )


class LinearModel(Stage, Model):
    """A fitted intercept and coefficients on the original scale, with their feature expansion."""

    inputCols = param("inputCols", "feature columns")
    degree = param("degree", "highest degree of the terms")
    intercept = param("intercept", "the prediction where all features are 0")
    slopes = param("slopes", "the coefficient of each term")
    nRows = param("nRows", "number of rows learned from")
    r2 = param("r2", "R2 on those rows; 1 for a constant target")
    listCol = param("listCol", "column with the names of the row's true dummies")
    defaults = {"listCol": None}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        terms = polynomial_terms(self.get("inputCols"), self.get("degree"))
        coefs = self.get("slopes")
        dot_product = weighted_sum(
            list(terms.values()), [coefs[name] for name in terms]
        )
        if dummy_coefs := {
            name: coef for name, coef in coefs.items() if name not in terms
        }:
            coef_map = from_json(lit(json.dumps(dummy_coefs)), "map<string, double>")
            dot_product = aggregate(
                column(self.get("listCol")),
                dot_product,
                lambda acc, dummy: acc + coalesce(coef_map[dummy], lit(0.0)),
            )
        return dataset.withColumn(PREDICTION_COL, dot_product + self.get("intercept"))

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return one row per term with its coefficient and the training row count and R2."""
        terms = [("intercept", self.get("intercept")), *self.get("slopes").items()]
        rows = [(*term, self.get("nRows"), self.get("r2")) for term in terms]
        return small_table(spark, rows, COEFFICIENTS_SCHEMA)


class LeastSquares(Regressor):
    """Minimises the residual sum of squares (RSS) over all terms up to ``degree``.

    If the solution is not unique, the minimum-norm one is used. Subclasses add regularisation,
    which applies to the unscaled coefficients and excludes the intercept.

    ``dummies`` are additional 0/1 terms, stored sparsely: each row lists its active ones in
    ``listCol``. The cost per row depends only on the dummies it lists, not on the total number.
    """

    degree = param("degree", "highest degree of the terms")
    dummies = param("dummies", "names of the dummies to fit")
    listCol = param("listCol", "column with the names of the row's true dummies")
    defaults = {"degree": 1, "dummies": (), "listCol": None}

    def terms(self) -> dict[str, Column]:
        return polynomial_terms(self.get("inputCols"), self.get("degree"))

    def term_names(self) -> list[str]:
        factors = polynomial_factors(self.get("inputCols"), self.get("degree"))
        return [*factors, *self.get("dummies")]

    def _fit(self, dataset: DataFrame) -> LinearModel:
        cols = [*self.terms().values(), number(self.get("labelCol"))]
        products = compute_cross_products(dataset, cols).get(())
        if products is None:
            raise NoRowsError("There are no complete rows to learn from")
        if dummies := self.get("dummies"):
            products = with_dummies(
                products, dataset, cols, column(self.get("listCol")), dummies
            )
            *term_idx, label_idx = range(len(cols))
            products = products.select(
                [*term_idx, *range(len(cols), len(products.means)), label_idx]
            )
        return self.solve(products)

    def solve(self, products: CrossProducts) -> LinearModel:
        """Fit a model from the cross products of the terms and the target, which must be last."""
        scatter, means = products.scatter, products.means
        if not np.isfinite(scatter).all():
            raise DataError("Cannot fit a linear model to infinite values")
        xx = scatter[:-1, :-1]
        xy = scatter[:-1, -1]
        yy = scatter[-1, -1]
        coefs = np.zeros(len(xy))
        varying = np.diag(xx) > 0
        if varying.any():
            coefs[varying] = self._slopes(
                xx[np.ix_(varying, varying)], xy[varying], products.n_rows
            )
        explained_ss = coefs @ (2 * xy - xx @ coefs)
        return LinearModel(
            inputCols=list(self.get("inputCols")),
            degree=self.get("degree"),
            intercept=float(means[-1] - coefs @ means[:-1]),
            slopes=dict(zip(self.term_names(), coefs.tolist())),
            listCol=self.get("listCol"),
            nRows=products.n_rows,
            r2=min(float(explained_ss / yy), 1.0) if yy else 1.0,
        )

    def _slopes(self, xx: np.ndarray, xy: np.ndarray, n_rows: int) -> np.ndarray:
        return _solve_min_norm(xx, xy)


class Ridge(LeastSquares):
    """Minimises ``RSS + alpha * sum(w^2)``."""

    alpha = param("alpha", "strength of the penalty")
    defaults = {"alpha": 1.0}

    def _slopes(self, xx: np.ndarray, xy: np.ndarray, n_rows: int) -> np.ndarray:
        return _solve_min_norm(xx + self.get("alpha") * np.eye(len(xy)), xy)


class ElasticNet(LeastSquares):
    """Minimises ``RSS / 2n + alpha * (l1Share * sum(|w|) + (1 - l1Share) * sum(w^2) / 2)``."""

    alpha = param("alpha", "strength of the penalties")
    l1Share = param("l1Share", "the absolute penalty's share of that strength")
    defaults = {"alpha": 0.1, "l1Share": 0.5}

    def _slopes(self, xx: np.ndarray, xy: np.ndarray, n_rows: int) -> np.ndarray:
        penalty = self.get("alpha") * n_rows
        l1_ratio = self.get("l1Share")
        hessian = xx + penalty * (1 - l1_ratio) * np.eye(len(xy))
        if not penalty * l1_ratio:
            return _solve_min_norm(hessian, xy)
        return _solve_l1_active_set(hessian, xy, penalty * l1_ratio)


class Lasso(ElasticNet):
    """Minimises ``RSS / 2n + alpha * sum(|w|)``, which can shrink coefficients to exactly 0."""

    defaults = {"l1Share": 1.0}


def _solve_min_norm(xx: np.ndarray, xy: np.ndarray) -> np.ndarray:
    """Solve ``xx @ w = xy`` for the minimum-norm ``w``, with a scale-invariant collinearity test."""
    scale = np.sqrt(np.diag(xx))
    eigenvalues, eigenvectors = np.linalg.eigh(xx / np.outer(scale, scale))
    directions = eigenvectors / scale[:, None]
    is_nonzero = eigenvalues > _COLLINEARITY_TOLERANCE
    basis = directions[:, is_nonzero]
    solution = basis @ (basis.T @ xy / eigenvalues[is_nonzero])
    null_basis, _ = np.linalg.qr(directions[:, ~is_nonzero])
    return solution - null_basis @ (null_basis.T @ solution)


def _solve_l1_active_set(
    xx: np.ndarray, xy: np.ndarray, threshold: float
) -> np.ndarray:
    """Minimise ``w @ xx @ w / 2 - xy @ w + threshold * sum(|w|)`` with an active-set method.

    Each iteration activates the coefficient that most violates the optimality (KKT) conditions and
    solves the active set directly, so collinearity does not slow convergence. A solution is
    returned only if it passes the optimality check.
    """
    scale = np.sqrt(np.diag(xx))
    xx = xx / np.outer(scale, scale)
    xy = xy / scale
    thresholds = threshold / scale
    coefs = np.zeros(len(xy))
    for _ in range(_STEPS_PER_TERM * len(xy)):
        neg_grad, signs = xy - xx @ coefs, np.sign(coefs)
        violations = np.where(
            signs, np.abs(neg_grad - thresholds * signs), np.abs(neg_grad) - thresholds
        )
        max_idx = np.argmax(violations)
        if violations[max_idx] <= _OPTIMALITY_TOLERANCE * (
            np.abs(xy).max() + np.abs(coefs).sum()
        ):
            return coefs / scale
        signs[max_idx] = signs[max_idx] or np.sign(neg_grad[max_idx])
        coefs = _solve_with_fixed_signs(xx, xy - thresholds * signs, coefs, signs)
    raise ConvergenceError(
        "The penalised slopes cannot be settled; drop nearly collinear features"
    )


def _solve_with_fixed_signs(
    xx: np.ndarray, xy: np.ndarray, start: np.ndarray, signs: np.ndarray
) -> np.ndarray:
    """Solve for the terms with a nonzero sign, dropping any whose coefficient reaches 0.

    Along a direction with zero curvature the step is very large, so it is truncated at the first
    zero crossing.
    """
    coefs = start.copy()
    active = np.flatnonzero(signs)
    while len(active):
        eigenvalues, eigenvectors = np.linalg.eigh(xx[np.ix_(active, active)])
        neg_grad = eigenvectors.T @ (xy - xx @ coefs)[active]
        step = eigenvectors @ (neg_grad / np.maximum(eigenvalues, np.finfo(float).eps))
        zero_crossings = np.flatnonzero((coefs[active] + step) * signs[active] < 0)
        step_sizes = -coefs[active][zero_crossings] / step[zero_crossings]
        coefs[active] += step_sizes.min(initial=1.0) * step
        if not len(zero_crossings):
            break
        drop_idx = active[zero_crossings[np.argmin(step_sizes)]]
        coefs[drop_idx], active = 0.0, active[active != drop_idx]
    return coefs
