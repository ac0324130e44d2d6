"""Base classes for the estimators and models in this package."""

import json
from collections.abc import Callable, Collection
from typing import Any, ClassVar

from pyspark.ml import Estimator
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReader, MLReadable, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tablewright.operators.columns import require_columns
from tablewright.sources.filesystem import Location

PREDICTION_COL = "prediction"


def param(name: str, doc: str) -> Param:
    """Declare a parameter in a class body."""
    return Param(Params._dummy(), name, doc)


class Stage(Params, MLReadable, MLWritable):
    """A persistable pipeline stage configured through keyword arguments.

    Small fitted state is stored in parameters, which must be JSON-serializable. State that grows
    with the data is stored in ``table``, which stays distributed and is saved as Parquet.
    """

    defaults: ClassVar[dict[str, Any]] = {}

    def __init__(self, table: DataFrame | None = None, **params: Any):
        super().__init__()
        self.table = table
        for base_class in reversed(type(self).__mro__):
            self._setDefault(**vars(base_class).get("defaults", {}))
        self._set(**params)

    def get(self, name: str) -> Any:
        """Return the value of a parameter, or its default if unset."""
        return self.getOrDefault(name)

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _StageReader(cls)


class _StageWriter(MLWriter):
    """Writes Spark's standard stage layout: parameters in ``metadata``, the table in ``data``."""

    def __init__(self, stage: Stage):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        stage, spark = self.stage, self.sparkSession
        metadata = {
            "class": f"{type(stage).__module__}.{type(stage).__name__}",
            "sparkVersion": spark.version,
            "uid": stage.uid,
            "paramMap": {
                key.name: value for key, value in stage.extractParamMap().items()
            },
            "defaultParamMap": {},
        }
        metadata_df = spark.range(1, numPartitions=1).select(lit(json.dumps(metadata)))
        metadata_df.write.text(f"{path}/metadata")
        if stage.table is not None:
            stage.table.write.parquet(f"{path}/data")


class _StageReader(DefaultParamsReader):
    def load(self, path: str) -> Stage:
        stage = super().load(path)
        if Location(self.sparkSession, f"{path}/data").exists():
            stage.table = self.sparkSession.read.parquet(f"{path}/data")
        return stage


class ColumnEstimator(Stage, Estimator):
    """An estimator that applies the same logic to multiple columns, fitted in shared passes."""

    inputCols = param(
        "inputCols", "columns to treat; by default all of the suitable type"
    )
    excludeCols = param(
        "excludeCols", "columns to leave out of that default, such as keys"
    )
    defaults = {"inputCols": None, "excludeCols": ()}

    def _columns(
        self,
        df: DataFrame,
        select_by_type: Callable[[DataFrame, Collection[str]], list[str]],
    ) -> list[str]:
        input_cols = self.get("inputCols")
        if input_cols is None:
            return select_by_type(df, self.get("excludeCols"))
        require_columns(df, input_cols)
        return list(input_cols)


class Regressor(Stage, Estimator):
    """An estimator that trains on scalar numeric columns, skipping rows with missing values.

    The fitted model adds a ``prediction`` column, which is null where a feature is missing.
    """

    inputCols = param("inputCols", "feature columns")
    labelCol = param("labelCol", "target column")
