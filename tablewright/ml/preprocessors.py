"""Preprocessing pipelines to fit once on training data and apply to new data."""

from collections.abc import Sequence

from pyspark.ml import Pipeline

from tablewright.ml.imputers import MedianImputer, ModeImputer
from tablewright.ml.scalers import StandardScaler
from tablewright.ml.vocabulary import LabelEncoder, OneHotEncoder


def build_scaling_pipeline(cols: Sequence[str], suffix: str = "") -> Pipeline:
    """Impute numeric columns with their medians, then standardise them."""
    return Pipeline(
        stages=[
            MedianImputer(inputCols=cols),
            StandardScaler(inputCols=cols, suffix=suffix),
        ]
    )


def build_one_hot_pipeline(cols: Sequence[str], suffix: str = "_slot") -> Pipeline:
    """Impute string columns with their modes, then one-hot encode them in a shared index space."""
    encoder = OneHotEncoder(inputCols=cols, suffix=suffix, nullIsValue=False)
    return Pipeline(stages=[ModeImputer(inputCols=cols), encoder])


def build_label_encoding_pipeline(cols: Sequence[str], suffix: str = "") -> Pipeline:
    """Impute string columns with their modes, then label-encode each column starting from 0."""
    encoder = LabelEncoder(inputCols=cols, suffix=suffix, nullIsValue=False)
    return Pipeline(stages=[ModeImputer(inputCols=cols), encoder])
