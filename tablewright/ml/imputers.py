"""Impute missing values with exact medians and modes. MLlib's ``Imputer`` median is approximate."""

from functools import partial

from pyspark.ml import Model
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from tablewright.errors import EmptyColumnError
from tablewright.functions.names import column
from tablewright.functions.numeric import number
from tablewright.ml.base import ColumnEstimator, Stage, param
from tablewright.operators.columns import (
    floating_columns,
    numeric_columns,
    text_columns,
)
from tablewright.operators.frequencies import modes
from tablewright.operators.quantiles import medians
from tablewright.session import run_concurrently


class FillModel(Stage, Model):
    """Replaces null and NaN with fitted values. Columns that were empty at fit time stay unfilled."""

    medians = param("medians", "fill for each numeric column, which becomes a double")
    modes = param("modes", "fill, as text, for each column that keeps its type")
    countCol = param(
        "countCol", "column to add with the number of cells filled in the row"
    )
    defaults = {"medians": {}, "modes": {}, "countCol": None}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fill_values = self.get("medians") | self.get("modes")
        double_cols = {*self.get("medians"), *floating_columns(dataset)}
        output_cols, imputed_flags = {}, []
        for name, fill_value in fill_values.items():
            value = number(name) if name in double_cols else column(name)
            data_type = (
                "double" if name in double_cols else dataset.schema[name].dataType
            )
            output_cols[name] = coalesce(value, lit(fill_value).cast(data_type))
            if fill_value is not None and self.get("countCol"):
                imputed_flags.append(value.isNull().cast("int"))
        if count_col := self.get("countCol"):
            output_cols[count_col] = sum(imputed_flags, lit(0))
        return dataset.withColumns(output_cols)


class _Imputer(ColumnEstimator):
    countCol = param(
        "countCol", "column to add with the number of cells filled in the row"
    )
    defaults = {"countCol": None}


class MedianImputer(_Imputer):
    """Imputes each numeric column with its median."""

    sourceCols = param(
        "sourceCols", "columns that take another column's median, mapped to it"
    )
    defaults = {"sourceCols": {}}

    def _fit(self, dataset: DataFrame) -> FillModel:
        cols = self._columns(dataset, numeric_columns)
        source_cols = {name: self.get("sourceCols").get(name, name) for name in cols}
        source_medians = medians(dataset, list(dict.fromkeys(source_cols.values())))
        fill_values = {
            name: source_medians[source] for name, source in source_cols.items()
        }
        return FillModel(medians=fill_values, countCol=self.get("countCol"))


class ModeImputer(_Imputer):
    """Imputes each string column with its mode, breaking ties by the smallest value."""

    def _fit(self, dataset: DataFrame) -> FillModel:
        fill_values = modes(dataset, self._columns(dataset, text_columns))
        return FillModel(modes=fill_values, countCol=self.get("countCol"))


class TableImputer(_Imputer):
    """Imputes numeric columns with medians and strings with modes. Raises on an empty column."""

    def _fit(self, dataset: DataFrame) -> FillModel:
        numeric = set(numeric_columns(dataset))
        median_cols = [
            name for name in self._columns(dataset, numeric_columns) if name in numeric
        ]
        mode_cols = [
            name for name in self._columns(dataset, text_columns) if name not in numeric
        ]
        col_medians, col_modes = run_concurrently(
            dataset.sparkSession,
            partial(medians, dataset, median_cols),
            partial(modes, dataset, mode_cols),
        )
        if empty_cols := [
            name for name, value in (col_medians | col_modes).items() if value is None
        ]:
            raise EmptyColumnError(
                f"Cannot fill the columns {empty_cols}: they have no value at all"
            )
        return FillModel(
            medians=col_medians, modes=col_modes, countCol=self.get("countCol")
        )
