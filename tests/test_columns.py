"""Tests for column selection, validation and cleaning."""

import math
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from tablewright.errors import MissingColumnError
from tablewright.operators import columns, tidy
from tests.comparing import assert_same_rows, get_physical_plan


@pytest.fixture(scope="module")
def mixed(frame):
    rows = [
        (1, 10, math.nan, " A ", True),
        (2, -3, 1.005, None, None),
        (3, 0, 2.0, "7", False),
    ]
    return frame(
        rows, "row_no long, price int, `sq. ft` double, note string, sold boolean"
    )


def test_selects_columns_by_type(mixed):
    assert columns.numeric_columns(mixed) == ["price", "sq. ft"]
    assert columns.numeric_columns(mixed, exclude=["price"]) == ["sq. ft"]
    assert columns.text_columns(mixed) == ["note"]


def test_select_and_drop_treat_column_names_literally(mixed):
    assert columns.select_columns(mixed, ["sq. ft", "price"]).columns == [
        "sq. ft",
        "price",
    ]
    assert columns.drop_columns(mixed, ["sq. ft", "sold"]).columns == [
        "row_no",
        "price",
        "note",
    ]


@pytest.mark.parametrize("operator", [columns.select_columns, columns.drop_columns])
def test_raises_on_unknown_column(mixed, operator):
    with pytest.raises(MissingColumnError, match="prize"):
        operator(mixed, ["prize"])


def test_target_resolves_to_first_candidate_present(mixed):
    assert columns.resolve_target(mixed) == "price"
    assert (
        columns.resolve_target(mixed.withColumnRenamed("sold", "survived"))
        == "survived"
    )
    with pytest.raises(MissingColumnError):
        columns.resolve_target(mixed.drop("price"))


def test_features_and_target_both_keep_key_column(mixed):
    features_df, target_df = columns.split_features_target(mixed, "row_no", "price")
    assert features_df.columns == ["row_no", "sq. ft", "note", "sold"]
    assert target_df.columns == ["row_no", "price"]


def test_cast_raises_on_non_numeric_value_even_without_ansi_mode(mixed, configure):
    configure("spark.sql.ansi.enabled", "false")
    numeric_df = columns.cast_numeric(mixed.filter("row_no > 1"), ["note"]).select(
        "note"
    )
    assert_same_rows(numeric_df, [(None,), (7.0,)])
    with pytest.raises(SparkRuntimeException, match="note holds a non-number:  A"):
        columns.cast_numeric(mixed, ["note"]).collect()


def test_non_negative_filter_drops_nan(mixed):
    assert_same_rows(
        tidy.keep_non_negative(mixed, ["price", "sq. ft"]).select("row_no"), [(3,)]
    )


def test_non_negative_filter_is_pushed_down_to_scan(spark, small_dir):
    homes_df = spark.read.parquet(f"{small_dir}/housing.parquet")
    assert "GreaterThanOrEqual(price,0)" in get_physical_plan(
        tidy.keep_non_negative(homes_df, ["price"])
    )


def test_normalize_text_preserves_schema(mixed):
    assert tidy.normalize_text(mixed).schema == mixed.schema


def test_rounds_decimals_and_preserves_integers(frame):
    df = frame(
        [(2**62 + 1, Decimal("0.125"), math.nan)], "n long, d decimal(6, 3), x double"
    )
    assert_same_rows(tidy.round_numbers(df), [(2**62 + 1, Decimal("0.12"), None)])
