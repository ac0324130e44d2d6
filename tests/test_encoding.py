"""Tests for label, one-hot and dummy encoding with small and large vocabularies."""

import pytest
from pyspark.sql.functions import spark_partition_id

from tablewright.errors import TooManyValuesError
from tablewright.ml.dummies import AutoEncoder
from tablewright.ml.preprocessors import build_one_hot_pipeline
from tablewright.ml.vocabulary import LabelEncoder, OneHotEncoder
from tests.comparing import assert_same_rows, get_physical_plan


@pytest.fixture(scope="module")
def known(frame):
    rows = [(1, "no", "b.", "same"), (2, "yes", "a", "same"), (3, None, "c`", "same")]
    return frame(
        [*rows, (4, "no", None, None)], "id long, flag string, kind string, one string"
    )


@pytest.fixture(scope="module")
def late(frame, known):
    return frame([(5, "maybe", "z", "other"), (6, "yes", "c`", "same")], known.schema)


def test_label_encoder_orders_numbers_numerically(frame):
    df = frame([(10,), (9,), (None,), (-1,)], "n long")
    encoded_df = LabelEncoder(inputCols=["n"], suffix="_code").fit(df).transform(df)
    assert_same_rows(encoded_df, [(-1, 0), (9, 1), (10, 2), (None, 3)])


def test_large_vocabulary_join_avoids_partition_skew(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ticket_expr = "CASE id % 3 WHEN 0 THEN 'agency' WHEN 1 THEN concat('t', 100000 + id div 3) END"
    df = spark.range(0, 30_000, 1, 32).selectExpr("id", f"{ticket_expr} AS ticket")
    encoded_df = LabelEncoder(broadcastBytes=0).fit(df).transform(df)

    expected = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN 1 + id div 3 ELSE 10001 END"
    assert (
        encoded_df.count()
        == encoded_df.filter(f"ticket = {expected}").count()
        == 30_000
    )
    assert "SortMergeJoin" in get_physical_plan(encoded_df)
    partition_sizes = dict(encoded_df.groupBy(spark_partition_id()).count().collect())
    assert max(partition_sizes.values()) < 7_500


def test_one_hot_encodes_unseen_values_as_zero_vector(known, late):
    model = OneHotEncoder(inputCols=["flag", "kind"]).fit(known)
    flag_slots = [(0, "flag", "no"), (1, "flag", "yes"), (2, "flag", None)]
    kind_slots = [
        (3, "kind", "a"),
        (4, "kind", "b."),
        (5, "kind", "c`"),
        (6, "kind", None),
    ]
    assert_same_rows(model.slots(), flag_slots + kind_slots)
    unseen, seen = model.with_vector(late).orderBy("id").collect()
    assert (unseen.flag_slot, unseen.kind_slot, list(unseen.features)) == (
        None,
        None,
        [0] * 7,
    )
    assert (seen.flag_slot, seen.kind_slot, list(seen.features)) == (
        1,
        5,
        [0, 1, 0, 0, 0, 1, 0],
    )


def test_all_null_column_has_no_one_hot_slot_after_imputation(frame):
    df = frame([(None, "a")], "hollow string, t string")
    encoded_df = build_one_hot_pipeline(["hollow", "t"]).fit(df).transform(df)
    assert_same_rows(encoded_df.select("hollow_slot", "t_slot"), [(None, 0)])


def test_auto_encoder_selects_encoding_by_cardinality(known, late):
    encoded_df = AutoEncoder().fit(known).transform(known.union(late.filter("id = 5")))
    assert encoded_df.columns == ["id", "flag", "one", "kind_b.", "kind_c`"]
    expected = [
        (1, 0, "same", True, False),
        (2, 1, "same", False, False),
        (3, None, "same", False, True),
        (4, 0, None, False, False),
        (5, None, "other", False, False),
    ]
    assert_same_rows(encoded_df, expected)


def test_binary_column_is_dummy_encoded_when_binary_codes_are_disabled(known):
    model = AutoEncoder(binaryCodes=False, excludeCols=["kind"]).fit(known)
    assert model.transform(known).columns == ["id", "kind", "one", "flag_yes"]


def test_auto_encoder_raises_when_max_values_is_exceeded(known):
    with pytest.raises(TooManyValuesError, match="kind"):
        AutoEncoder(maxValues=5).fit(known)


@pytest.mark.parametrize("columns", [False, True])
def test_dummy_array_omits_first_category_and_unseen_values(
    known, late, output, columns
):
    output.write_model(
        "model", AutoEncoder(dummyColumns=columns, listCol="dummies").fit(known)
    )
    dummies_df = (
        output.read_model("model").transform(known.union(late)).select("id", "dummies")
    )
    expected = [["kind_b."], [], ["kind_c`"], [], [], ["kind_c`"]]
    assert_same_rows(dummies_df, enumerate(expected, start=1))
