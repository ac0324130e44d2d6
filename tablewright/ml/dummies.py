"""Encode string columns by cardinality: a 0/1 code for two values, dummy variables for more."""

import json
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.ml import Model
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_compact,
    col,
    concat,
    from_json,
    inline,
    lit,
    struct,
    when,
)

from tablewright.errors import DataError, TooManyValuesError
from tablewright.functions.names import column
from tablewright.ml.base import ColumnEstimator, Stage, param
from tablewright.ml.vocabulary import LabelEncoder, VocabularyModel
from tablewright.operators.columns import select_columns, text_columns
from tablewright.operators.frequencies import distinct_counts, present_values
from tablewright.task_sizes import bounded_tasks

# Each dummy column adds to the query plan. This limit is far above what Spark's planner can handle.
MAX_COLLECTED_VALUES = 100_000

_CODE_COL = "__code"


class AutoEncoderModel(Stage, Model):
    """Replaces binary columns with 0/1 codes and higher-cardinality columns with dummy variables.

    Each value except the smallest (the baseline) gets a dummy named ``<column>_<value>``. Null and
    unseen values produce a null code and no active dummy.
    """

    binary = param(
        "binary", "the smaller and the larger value of each two-valued column"
    )
    baselines = param(
        "baselines", "the smallest value of each column that becomes dummies"
    )
    dummyValues = param(
        "dummyValues", "the values that get a column; None if they are listed"
    )
    vocabulary = param(
        "vocabulary", "how to look values up in the table, if they are listed"
    )
    listCol = param("listCol", "column to add with the names of the row's true dummies")
    defaults = {"dummyValues": None, "vocabulary": None, "listCol": None}

    @property
    def has_dummy_columns(self) -> bool:
        """Whether each dummy gets a boolean column instead of only appearing in ``listCol``."""
        return self.get("dummyValues") is not None

    @property
    def dummy_columns(self) -> dict[str, tuple[str, str]]:
        """A mapping from each dummy column name to its source column and value."""
        return dict(_build_dummy_names(self.get("dummyValues") or {}))

    def count_dummies(self, train_df: DataFrame) -> int:
        """Count the dummies. This requires a shuffle if the model only outputs ``listCol``."""
        if self.has_dummy_columns:
            return len(self.dummy_columns)
        source_cols = list(self.get("baselines"))
        with bounded_tasks(select_columns(train_df, source_cols)):
            cardinalities = distinct_counts(train_df, source_cols).collect()
        return sum(row.n_distinct - 1 for row in cardinalities)

    def long_form(self, dataset: DataFrame, key_col: str) -> DataFrame:
        """Return the encoding in long format, with one row per input row and encoded feature.

        The output columns are ``key_col``, feature, encoding_rule and encoded. The features are
        passed as a single array literal, so the query plan does not grow with their number.
        """
        binary = self.get("binary")
        source_cols = [*binary, *self.get("baselines")]
        features = [
            (name, "binary", name, larger) for name, (_, larger) in binary.items()
        ]
        features += [
            (dummy, "dummy", *source) for dummy, source in self.dummy_columns.items()
        ]
        feature_specs = [
            {
                "feature": feature,
                "rule": rule,
                "source": source_cols.index(name),
                "value": value,
            }
            for feature, rule, name, value in features
        ]
        schema = (
            "array<struct<feature: string, rule: string, source: int, value: string>>"
        )
        source_values = (
            array(*map(column, source_cols)).cast("array<string>").alias("_cells")
        )
        is_active = (
            "if(rule = 'binary', _cells[source] = value, _cells[source] <=> value)"
        )
        return (
            dataset.select(column(key_col).alias("_key"), source_values)
            .select("*", inline(from_json(lit(json.dumps(feature_specs)), schema)))
            .selectExpr("_key", "feature", "rule", f"int({is_active})")
            .toDF(key_col, "feature", "encoding_rule", "encoded")
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        encoded_cols = {
            name: when(column(name) == smaller, 0)
            .when(column(name) == larger, 1)
            .cast("long")
            for name, (smaller, larger) in self.get("binary").items()
        }
        for dummy, (name, value) in self.dummy_columns.items():
            encoded_cols[dummy] = column(name).eqNullSafe(value)
        source_cols = list(self.get("baselines"))
        if list_col := self.get("listCol"):
            active_dummies = array_compact(array(*map(self._true_dummy, source_cols)))
            encoded_cols[list_col] = active_dummies.cast("array<string>")
        if self.get("vocabulary"):
            vocab_model = VocabularyModel(
                self.table, columns=self.get("vocabulary"), suffix=_CODE_COL
            )
            dataset = vocab_model.transform(dataset)
        return dataset.withColumns(encoded_cols).drop(
            *source_cols, *[name + _CODE_COL for name in source_cols]
        )

    def _true_dummy(self, name: str) -> Column:
        value = column(name)
        if self.has_dummy_columns:
            has_dummy = value.isin(self.get("dummyValues")[name])
        elif self.get("vocabulary"):
            has_dummy = column(name + _CODE_COL) > 0
        else:
            has_dummy = value != self.get("baselines")[name]
        return when(has_dummy, concat(lit(f"{name}_"), value))


class AutoEncoder(ColumnEstimator):
    """Selects each string column's encoding by cardinality, leaving constant columns unchanged.

    The output format is set by the caller and never depends on the data. With ``dummyColumns``,
    every dummy becomes a boolean column. Otherwise, each row lists its active dummies in
    ``listCol`` and the full vocabulary is never collected to the driver, which suits columns whose
    cardinality grows with the table.
    """

    binaryCodes = param(
        "binaryCodes", "whether two values give a 0/1 code rather than one dummy"
    )
    dummyColumns = param("dummyColumns", "whether each dummy gets a column")
    maxValues = param(
        "maxValues", "most values to gather for such columns before giving up"
    )
    listCol = param("listCol", "column to add with the names of the row's true dummies")
    expectUnseen = param(
        "expectUnseen",
        "whether the model will meet other rows than it learned from; if not, listed dummies need "
        "neither a stored vocabulary nor a join",
    )
    defaults = {
        "binaryCodes": True,
        "dummyColumns": True,
        "maxValues": MAX_COLLECTED_VALUES,
        "listCol": None,
        "expectUnseen": True,
    }

    def _fit(self, dataset: DataFrame) -> AutoEncoderModel:
        input_cols = self._columns(dataset, text_columns)
        if self.get("dummyColumns"):
            return self._fit_columns(dataset, input_cols)
        if not self.get("listCol"):
            raise ValueError(
                "Dummies need columns or a list; set dummyColumns or listCol"
            )
        return self._fit_list(dataset, input_cols)

    def _fit_columns(
        self, dataset: DataFrame, input_cols: Sequence[str]
    ) -> AutoEncoderModel:
        categories = _collect_sorted_values(dataset, input_cols, self.get("maxValues"))
        model_params = self._choose_rules(categories)
        dummy_values = {
            name: categories[name][1:] for name in model_params["baselines"]
        }
        _require_unused_names(dataset, dummy_values)
        return AutoEncoderModel(**model_params, dummyValues=dummy_values)

    def _fit_list(
        self, dataset: DataFrame, input_cols: Sequence[str]
    ) -> AutoEncoderModel:
        sketches = _sketch_columns(dataset, input_cols)
        # A column with an estimated cardinality above 4 is not binary, so it can skip the shuffle.
        low_cardinality_cols = [
            name for name, sketch in sketches.items() if sketch.size <= 4
        ]
        categories = _collect_sorted_values(
            dataset, low_cardinality_cols, self.get("maxValues")
        )
        model_params = self._choose_rules(categories)
        model_params["baselines"] = {
            name: sketch.smallest
            for name, sketch in sketches.items()
            if name in model_params["baselines"] or name not in categories
        }
        if not (self.get("expectUnseen") and model_params["baselines"]):
            return AutoEncoderModel(**model_params)
        vocab_model = LabelEncoder(
            inputCols=list(model_params["baselines"]), nullIsValue=False
        ).fit(dataset)
        return AutoEncoderModel(
            vocab_model.table, **model_params, vocabulary=vocab_model.get("columns")
        )

    def _choose_rules(self, categories: Mapping[str, list[str]]) -> dict:
        dummy_threshold = 2 if self.get("binaryCodes") else 1
        return {
            "binary": {
                name: values
                for name, values in categories.items()
                if 1 < len(values) <= dummy_threshold
            },
            "baselines": {
                name: values[0]
                for name, values in categories.items()
                if len(values) > dummy_threshold
            },
            "listCol": self.get("listCol"),
        }


def _sketch_columns(df: DataFrame, input_cols: Sequence[str]) -> dict[str, Row]:
    """Return each column's minimum (``smallest``) and cardinality (``size``, to about 10%)."""
    sketches = [
        struct(
            F.min(value).alias("smallest"),
            approx_count_distinct(value, 0.1).alias("size"),
        )
        for value in map(column, input_cols)
    ]
    return dict(zip(input_cols, df.agg(*sketches).collect()[0])) if input_cols else {}


def _collect_sorted_values(
    df: DataFrame, input_cols: Sequence[str], limit: int
) -> dict[str, list[str]]:
    """Collect each column's distinct values in code-point order.

    Raises ``TooManyValuesError`` if there are more than ``limit`` values across all columns.
    """
    categories: dict[str, list[str]] = {name: [] for name in input_cols}
    if input_cols:
        distinct_df = present_values(df, input_cols).select("column_name", "value_text")
        for name, value in distinct_df.take(limit + 1):
            categories[name].append(value)
    if sum(map(len, categories.values())) > limit:
        max_cardinality_col = max(categories, key=lambda name: len(categories[name]))
        raise TooManyValuesError(
            f"There are over {limit} values to make columns of, most of them in {max_cardinality_col}; "
            "leave that column out, or have the dummies listed instead"
        )
    return {name: sorted(values) for name, values in categories.items()}


def _build_dummy_names(
    dummy_values: Mapping[str, Sequence[str]],
) -> list[tuple[str, tuple[str, str]]]:
    pairs = [(name, value) for name, values in dummy_values.items() for value in values]
    return [(f"{name}_{value}", (name, value)) for name, value in pairs]


def _require_unused_names(
    df: DataFrame, dummy_values: Mapping[str, Sequence[str]]
) -> None:
    """Raise if a dummy name collides with another column, ignoring case as Spark does."""
    names = [*df.columns, *[dummy for dummy, _ in _build_dummy_names(dummy_values)]]
    if duplicates := [
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    ]:
        raise DataError(
            f"Several columns would be named {duplicates}; normalize the text, or rename"
        )


def summarize_encoding_widths(df: DataFrame) -> DataFrame:
    """Return each column's distinct count, ``AutoEncoder`` rule and number of encoded columns."""
    is_text = col("column_name").isin(text_columns(df))
    cardinality = col("n_distinct")
    needs_dummies = is_text & (cardinality > 2)
    rule = (
        when(needs_dummies, "dummies")
        .when(is_text & (cardinality == 2), "binary")
        .otherwise("unchanged")
    )
    return distinct_counts(df, df.columns).withColumns(
        {
            "encoding_rule": rule,
            "n_encoded_columns": when(needs_dummies, cardinality - 1).otherwise(1),
        }
    )
