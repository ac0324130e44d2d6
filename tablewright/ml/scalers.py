"""Scale numeric columns. Missing values are ignored when fitting and stay missing in the output.

MLlib's scalers require vectors without missing values and use different conventions: the sample
standard deviation, 0.5 for a constant column, and approximate quartiles.
"""

from abc import abstractmethod

from pyspark.ml import Model
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when

from tablewright.functions.numeric import double, number
from tablewright.ml.base import ColumnEstimator, Stage, param
from tablewright.operators.columns import numeric_columns
from tablewright.operators.quantiles import quartiles
from tablewright.operators.statistics import moments

ScalingParams = dict[str, tuple[float | None, float | None]]


class ScalerModel(Stage, Model):
    """Maps each column to ``(x - center) / divisor``.

    A column without a center becomes null, and one whose divisor is 0 becomes 0.
    """

    scales = param("scales", "center and divisor of each column")
    suffix = param(
        "suffix", "ending of the output columns' names; if empty, inputs are replaced"
    )
    defaults = {"suffix": ""}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        def scale_column(
            name: str, center: float | None, divisor: float | None
        ) -> Column:
            if divisor == 0:
                return when(number(name).isNotNull(), 0.0)
            return (number(name) - double(center)) / double(divisor)

        suffix = self.get("suffix")
        return dataset.withColumns(
            {
                name + suffix: scale_column(name, *scale)
                for name, scale in self.get("scales").items()
            }
        )


class _Scaler(ColumnEstimator):
    suffix = param(
        "suffix", "ending of the output columns' names; if empty, inputs are replaced"
    )
    defaults = {"suffix": ""}

    @abstractmethod
    def _measure(self, df: DataFrame, cols: list[str]) -> ScalingParams:
        """Compute the center and spread of each column."""

    def _fit(self, dataset: DataFrame) -> ScalerModel:
        stats = self._measure(dataset, self._columns(dataset, numeric_columns))
        scales = {
            name: (center, spread or 1.0) for name, (center, spread) in stats.items()
        }
        return ScalerModel(scales=scales, suffix=self.get("suffix"))


class StandardScaler(_Scaler):
    """Centers on the mean and divides by the population standard deviation, or by 1 if that is 0."""

    def _measure(self, df: DataFrame, cols: list[str]) -> ScalingParams:
        return {name: (m.mean, m.deviation) for name, m in moments(df, cols).items()}


class MinMaxScaler(_Scaler):
    """Scales to the range [0, 1]. A constant column maps to 0."""

    def _measure(self, df: DataFrame, cols: list[str]) -> ScalingParams:
        return {
            name: (m.minimum, m.maximum - m.minimum if m.n_values else None)
            for name, m in moments(df, cols).items()
        }


class RobustScaler(_Scaler):
    """Centers on the median and divides by the interquartile range, or by 1 if that is 0."""

    exact = param(
        "exact", "whether to find exact quartiles, or estimate them in one pass"
    )
    defaults = {"exact": True}

    def _measure(self, df: DataFrame, cols: list[str]) -> ScalingParams:
        col_quartiles = quartiles(df, cols, self.get("exact"))
        return {name: (q.median, q.iqr) for name, q in col_quartiles.items()}
