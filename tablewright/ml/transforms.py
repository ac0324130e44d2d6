"""Log transforms, binning, derived features, and a pipeline that applies them after scaling."""

import math

from pyspark.ml import Estimator, Model, PipelineModel, Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, log1p

from tablewright.functions.numeric import BAND_LABELS, equal_width_band, number
from tablewright.ml.base import ColumnEstimator, Stage, param
from tablewright.ml.scalers import ScalerModel
from tablewright.operators.columns import numeric_columns, text_columns
from tablewright.operators.features import (
    with_family_size,
    with_name_length,
    with_price_per_area,
)
from tablewright.operators.quantiles import Quartiles, quartiles
from tablewright.operators.statistics import moments
from tablewright.operators.tidy import normalize_text, round_numbers

# Default input columns for each derived feature.
FEATURE_INPUTS = {
    "price_per_area": ("price", "area"),
    "family_size": ("sibsp", "parch"),
    "name_length": ("full_name",),
}

_FEATURE_BUILDERS = {
    "price_per_area": (with_price_per_area, numeric_columns),
    "family_size": (with_family_size, numeric_columns),
    "name_length": (with_name_length, text_columns),
}


class TextNormalizer(Stage, Transformer):
    """Trims and lowercases every string column."""

    excludeCols = param("excludeCols", "columns to leave as they are")
    defaults = {"excludeCols": ()}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return normalize_text(dataset, self.get("excludeCols"))


class Rounder(Stage, Transformer):
    """Rounds every fractional column using half-even rounding."""

    places = param("places", "decimal places to keep")
    excludeCols = param("excludeCols", "columns to leave as they are")
    defaults = {"places": 2, "excludeCols": ()}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return round_numbers(dataset, self.get("places"), self.get("excludeCols"))


class DerivedFeatures(Stage, Transformer):
    """Adds each derived feature whose input columns are present with the expected type."""

    inputs = param("inputs", "the columns that each feature is made from")
    excludeCols = param("excludeCols", "columns that no feature may be made from")
    defaults = {"inputs": FEATURE_INPUTS, "excludeCols": ()}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        for feature, input_cols in self.get("inputs").items():
            add_feature, get_eligible_columns = _FEATURE_BUILDERS[feature]
            if set(input_cols) <= set(
                get_eligible_columns(dataset, self.get("excludeCols"))
            ):
                dataset = add_feature(dataset, *input_cols)
        return dataset


class Log1pModel(Stage, Model):
    """Replaces columns with ``ln(1 + x)``, which is null for ``x <= -1``."""

    loggedCols = param("loggedCols", "columns to transform")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(
            {name: log1p(number(name)) for name in self.get("loggedCols")}
        )


class LogIfNonNegative(ColumnEstimator):
    """Selects the numeric columns with no negative or missing values for a log transform."""

    def _fit(self, dataset: DataFrame) -> Log1pModel:
        names = self._columns(dataset, numeric_columns)
        non_negative_counts = [count_if(number(name) >= 0) for name in names]
        [(n_rows, *counts)] = dataset.agg(F.count("*"), *non_negative_counts).collect()
        return Log1pModel(
            loggedCols=[name for name, count in zip(names, counts) if count == n_rows]
        )


class BinningModel(Stage, Model):
    """Labels each value with its equal-width bin over the fitted range."""

    inputCol = param("inputCol", "column to band")
    outputCol = param("outputCol", "column to add")
    extent = param("extent", "the lowest and highest learned value")
    labels = param("labels", "the bands' names, from the lowest up")
    defaults = {"outputCol": "category", "labels": BAND_LABELS}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        value = number(self.get("inputCol"))
        bin_label = equal_width_band(value, *self.get("extent"), self.get("labels"))
        return dataset.withColumn(self.get("outputCol"), bin_label)


class EqualWidthBinner(Stage, Estimator):
    """Fits labeled, right-closed, equal-width bins to a column's range."""

    inputCol = param("inputCol", "column to band")
    outputCol = param("outputCol", "column to add")
    labels = param("labels", "the bands' names, from the lowest up")
    defaults = BinningModel.defaults

    def _fit(self, dataset: DataFrame) -> BinningModel:
        [stats] = moments(dataset, [self.get("inputCol")]).values()
        return self._copyValues(BinningModel(extent=(stats.minimum, stats.maximum)))


class FeaturePipeline(ColumnEstimator):
    """Scales numeric columns, log-transforms those that end up non-negative, and derives features.

    The scaling is equivalent to standard, min-max and robust scaling applied in sequence. All three
    are increasing linear maps, so they compose to ``(x - median) / IQR``. If the IQR is zero, the
    range is used as the divisor, and a constant column scales to 0. A single five-number summary
    per column therefore determines the scaling, the log transform and the bins of ``category``,
    which is derived from the first column.
    """

    featureInputs = param(
        "featureInputs", "the columns that each derived feature is made from"
    )
    defaults = {"featureInputs": FEATURE_INPUTS}

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        names = self._columns(dataset, numeric_columns)
        column_stats = quartiles(dataset, names)
        stages = [
            ScalerModel(
                scales={
                    name: (stats.median, _scale_divisor(stats))
                    for name, stats in column_stats.items()
                }
            ),
            Log1pModel(
                loggedCols=[
                    name
                    for name, stats in column_stats.items()
                    if _should_log_transform(stats)
                ]
            ),
            DerivedFeatures(
                inputs=self.get("featureInputs"), excludeCols=self.get("excludeCols")
            ),
        ]
        if names:
            stages.append(
                BinningModel(
                    inputCol=names[0], extent=_transformed_range(column_stats[names[0]])
                )
            )
        return PipelineModel(stages)


def _scale_divisor(stats: Quartiles) -> float | None:
    return stats.iqr or stats.maximum - stats.minimum if stats.n_values else None


def _should_log_transform(stats: Quartiles) -> bool:
    return stats.n_values > 0 and stats.minimum == stats.median


def _transformed_range(stats: Quartiles) -> list[float | None]:
    """Return the column's minimum and maximum after scaling and any log transform."""
    if not stats.n_values:
        return [None, None]
    scaled = [
        (bound - stats.median) / (_scale_divisor(stats) or 1.0)
        for bound in (stats.minimum, stats.maximum)
    ]
    return (
        [math.log1p(bound) for bound in scaled]
        if _should_log_transform(stats)
        else scaled
    )
