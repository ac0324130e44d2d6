"""Regression metrics as aggregates, so any number of models and folds can be scored in one pass."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    greatest,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tablewright.functions.aggregates import varies

METRICS = ("mae", "mse", "rmse", "r2", "adjusted_r2", "mape")
# Metrics for which lower is better.
ERROR_METRICS = ("mae", "mse", "rmse", "mape")

# Machine epsilon, used as a floor on the MAPE denominator to avoid division by zero.
MAPE_EPSILON = 2.0**-52


def regression_metrics(
    actual: Column, predicted: Column, n_features: int, score_constant: bool = True
) -> list[Column]:
    """Compute the six ``METRICS`` over rows where both values are non-null.

    MAPE is a fraction, not a percentage. R2 is null for fewer than two rows. For a constant target,
    R2 is 1 for a perfect fit and 0 otherwise, or null if ``score_constant`` is False.
    """
    residual = actual - predicted
    scored_actual = when(predicted.isNotNull(), actual)
    n_rows = count(residual)
    mse = avg(residual * residual)

    r2 = when(varies(scored_actual), 1 - try_divide(mse, var_pop(scored_actual)))
    if score_constant:
        r2 = r2.when(n_rows > 1, (mse == 0).cast("double"))
    residual_dof = n_rows - (n_features + 1)
    adjusted_r2 = when(residual_dof > 0, 1 - (1 - r2) * (n_rows - 1) / residual_dof)
    mape = avg(F.abs(residual) / greatest(F.abs(actual), lit(MAPE_EPSILON)))

    metric_exprs = (avg(F.abs(residual)), mse, sqrt(mse), r2, adjusted_r2, mape)
    return [expr.alias(name) for name, expr in zip(METRICS, metric_exprs)]
