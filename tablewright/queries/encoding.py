"""Encode categorical columns as numeric features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tablewright.ml.dummies import AutoEncoder
from tablewright.ml.preprocessors import build_one_hot_pipeline
from tablewright.ml.vocabulary import LabelEncoder, OneHotEncoder, OneHotModel
from tablewright.operators.columns import ROW_NO
from tablewright.operators.duplicates import deduplicate
from tablewright.operators.tidy import normalize_text
from tablewright.queries.tables import (
    HOUSING,
    LATE_PASSENGERS,
    PASSENGER_KEY,
    PASSENGERS,
    load_distinct_passengers,
    load,
)
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.scratch import released


def label_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label-encode passenger sex, ticket, cabin and port in sorted order. Writes the ``codes``."""
    input_cols = ["sex", "ticket", "cabin", "embarked"]
    passengers = load(spark, data_dir, PASSENGERS).select(PASSENGER_KEY, *input_cols)
    model = LabelEncoder(inputCols=input_cols, suffix="_code").fit(passengers)
    OutputFolder.at(spark, output_dir, "label_encode").write_table(
        "codes", model.codes()
    )
    return model.transform(deduplicate(passengers)).drop(*input_cols)


def auto_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one row per home and encoded feature. Writes the wide table as ``encoded_housing``."""
    housing = normalize_text(load(spark, data_dir, HOUSING))
    model = AutoEncoder().fit(housing)
    output = OutputFolder.at(spark, output_dir, "auto_encode")
    output.write_table("encoded_housing", model.transform(housing))
    return model.long_form(housing, ROW_NO)


def one_hot_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode late-arriving passengers, fitting on existing ones. Writes the ``slots``."""
    encoder = OneHotEncoder(inputCols=["embarked", "cabin", "ticket"])
    model = encoder.fit(load(spark, data_dir, PASSENGERS))
    OutputFolder.at(spark, output_dir, "one_hot_encode").write_table(
        "slots", model.slots()
    )
    return _select_slot_columns(
        model.transform(load(spark, data_dir, LATE_PASSENGERS)), model
    )


def categorical_preprocessor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and reload a ``preprocessor`` to impute and one-hot encode late-arriving passengers."""
    input_cols = ["sex", "embarked", "cabin"]
    output = OutputFolder.at(spark, output_dir, "categorical_preprocessor")
    with released(load_distinct_passengers(spark, data_dir, input_cols)) as train_df:
        output.write_model(
            "preprocessor", build_one_hot_pipeline(input_cols).fit(train_df)
        )
    model = output.read_model("preprocessor")
    return _select_slot_columns(
        model.transform(load(spark, data_dir, LATE_PASSENGERS)), model.stages[-1]
    )


def _select_slot_columns(encoded_df: DataFrame, model: OneHotModel) -> DataFrame:
    slot_cols = [name + model.get("suffix") for name in model.get("columns")]
    return encoded_df.select(
        PASSENGER_KEY, *slot_cols, lit(model.n_slots).cast("long").alias("n_slots")
    )
