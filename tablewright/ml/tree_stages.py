"""Pre- and postprocessing stages that let MLlib tree models work with plain columns."""

import math
from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, when, zeroifnull

from tablewright.functions.names import quoted
from tablewright.functions.numeric import number
from tablewright.ml.base import PREDICTION_COL, Stage, param

FEATURES_COL = "_features"


def all_not_missing(names: Sequence[str]) -> Column:
    """Return a predicate that is true when none of the given numeric columns is null or NaN."""
    conditions = [f"nanvl(double({quoted(name)}), NULL) IS NOT NULL" for name in names]
    return expr(f"least(true, {', '.join(conditions)})")


class FeatureAssembler(Stage, Transformer):
    """Assembles features into an MLlib vector, bucketizing those that have ``edges``."""

    inputCols = param("inputCols", "feature columns")
    edges = param("edges", "the inner bin edges of the features that are binned")
    defaults = {"edges": {}}

    def with_values(self, dataset: DataFrame) -> DataFrame:
        """Add the features as an array column, which can be used as a grouping or sort key."""
        edges = self.get("edges")
        feature_exprs = {
            name: zeroifnull(number(name)) for name in self.get("inputCols")
        }
        bin_inputs = {
            f"_value_{i}": feature_exprs[name] for i, name in enumerate(edges)
        }
        bin_cols = [f"{input_col}_bin" for input_col in bin_inputs]
        if edges:
            splits = [
                [-math.inf, *inner_edges, math.inf] for inner_edges in edges.values()
            ]
            bucketizer = Bucketizer(
                splitsArray=splits, inputCols=list(bin_inputs), outputCols=bin_cols
            )
            dataset = bucketizer.transform(dataset.withColumns(bin_inputs))
        feature_exprs |= zip(edges, map(col, bin_cols))
        return dataset.withColumn(FEATURES_COL, array(*feature_exprs.values())).drop(
            *bin_inputs, *bin_cols
        )

    def as_vector(self, dataset: DataFrame) -> DataFrame:
        """Convert the feature array to a vector, with size metadata to avoid an extra MLlib job."""
        metadata = {"ml_attr": {"num_attrs": len(self.get("inputCols"))}}
        return dataset.withColumn(
            FEATURES_COL, array_to_vector(FEATURES_COL)
        ).withMetadata(FEATURES_COL, metadata)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.as_vector(self.with_values(dataset))


class PredictionPostprocessor(Stage, Transformer):
    """Undoes target centering, nulls predictions for incomplete rows, and drops helper columns."""

    inputCols = param("inputCols", "feature columns")
    center = param(
        "center", "what was subtracted from the target before the trees were grown"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        is_complete = all_not_missing(self.get("inputCols"))
        prediction = when(is_complete, col(PREDICTION_COL) + self.get("center"))
        return dataset.withColumn(PREDICTION_COL, prediction).drop(FEATURES_COL)
