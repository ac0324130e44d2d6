"""Label and one-hot encoding for string columns, including high-cardinality ones.

MLlib's ``StringIndexer`` collects all labels on one machine. Here the vocabulary is a DataFrame:
codes are assigned with a distributed sort and applied with a join.
"""

from collections.abc import Sequence

from pyspark.ml import Model, feature
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    octet_length,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from tablewright.functions.names import column
from tablewright.functions.numeric import integer_array
from tablewright.ml.base import ColumnEstimator, Stage, param
from tablewright.operators.columns import select_columns, text_columns
from tablewright.operators.frequencies import (
    count_values,
    aggregate_by_column,
    present_values,
    sort_key_fields,
)
from tablewright.operators.ranking import with_global_position
from tablewright.task_sizes import bounded_tasks

# A column's vocabulary is broadcast up to this measured size; larger ones use a shuffle join.
MAX_BROADCAST_BYTES = 32 * 2**20
# Per-entry overhead in the join's hash table, excluding the string itself.
ENTRY_BYTES = 64
# In a shuffle join, keys with at least this fraction of the rows are salted to reduce skew.
HOT_KEY_THRESHOLD = 0.002
NUM_SALT_BUCKETS = 512


class VocabularyModel(Stage, Model):
    """Looks up each value's ``code`` in ``table``. Unseen values map to null."""

    columns = param("columns", "per column: its size, null's code, and how to join it")
    suffix = param(
        "suffix", "ending of the output columns' names; if empty, inputs are replaced"
    )

    def codes(self) -> DataFrame:
        """Return the value-to-code mapping for every column."""
        return self.table.select("column_name", "value_text", "code")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        for name, vocab_info in self.get("columns").items():
            encoded_df = self._with_code(
                dataset.withColumn("_value", column(name).cast("string")), name
            )
            code = when(col("_value").isNull(), vocab_info["null_code"]).otherwise(
                col("_code")
            )
            output_col = name + self.get("suffix")
            column_order = list(dict.fromkeys([*dataset.columns, output_col]))
            dataset = select_columns(
                encoded_df.withColumn(output_col, code), column_order
            )
        return dataset

    def _with_code(self, df: DataFrame, name: str) -> DataFrame:
        """Add ``_code`` by joining ``_value`` to the given column's vocabulary."""
        vocab_info = self.get("columns")[name]
        vocab_df = self.table.filter(col("column_name") == name)
        vocab_df = vocab_df.selectExpr("value_text AS _value", "code AS _code")
        if vocab_info["broadcast"]:
            return df.join(broadcast(vocab_df), "_value", "left")
        return _salted_join(df, vocab_df, vocab_info["hot_hashes"])


def _salted_join(
    df: DataFrame, vocab_df: DataFrame, hot_hashes: list[int]
) -> DataFrame:
    """Left-join on ``_value``, salting null and hot keys by partition ID to reduce skew."""
    is_hot_key = array_contains(integer_array(hot_hashes), xxhash64("_value"))
    n_salts = when(is_hot_key | col("_value").isNull(), NUM_SALT_BUCKETS).otherwise(1)
    return df.withColumn("_salt", spark_partition_id() % n_salts).join(
        vocab_df.withColumn("_salt", explode(sequence(lit(0), n_salts - 1))),
        ["_value", "_salt"],
        "left",
    )


class OneHotModel(VocabularyModel):
    """Sparse one-hot encoding that outputs the index of the active slot for each column.

    Slot indices are consecutive across columns. An unseen value has no slot, so all slots for its
    column are 0.
    """

    @property
    def n_slots(self) -> int:
        return sum(vocab_info["size"] for vocab_info in self.get("columns").values())

    def _first_slots(self) -> dict[str, int]:
        offsets, next_offset = {}, 0
        for name, vocab_info in self.get("columns").items():
            offsets[name] = next_offset
            next_offset += vocab_info["size"]
        return offsets

    def slots(self) -> DataFrame:
        """Return each slot index with its column name and value."""
        offsets = self._first_slots()
        offset_map = map_from_arrays(
            lit(list(offsets)), integer_array(offsets.values())
        )
        slot = offset_map[col("column_name")] + col("code")
        return self.table.select(slot.alias("slot"), "column_name", "value_text")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        offsets = {
            name + self.get("suffix"): offset
            for name, offset in self._first_slots().items()
        }
        encoded_df = super()._transform(dataset)
        return encoded_df.withColumns(
            {name: column(name) + offset for name, offset in offsets.items()}
        )

    def with_vector(
        self, dataset: DataFrame, output_col: str = "features"
    ) -> DataFrame:
        """Apply ``transform`` and also add the encoding as a single sparse vector for MLlib."""
        code_exprs: dict[str, Column] = {}
        for input_col, offset in self._first_slots().items():
            size = self.get("columns")[input_col]["size"]
            # Map unseen values to an extra last category, which MLlib drops (dropLast=True).
            code = coalesce(column(input_col + self.get("suffix")) - offset, lit(size))
            metadata = {"ml_attr": {"type": "nominal", "num_vals": size + 1}}
            if size:
                code_exprs[f"_code_{offset}"] = code.cast("double").alias(
                    "code", metadata=metadata
                )
        vector_cols = [f"{code_col}_vector" for code_col in code_exprs]
        encoded_df = self.transform(dataset).withColumns(code_exprs)
        encoder = feature.OneHotEncoder(
            inputCols=list(code_exprs), outputCols=vector_cols, dropLast=True
        )
        assembler = feature.VectorAssembler(inputCols=vector_cols, outputCol=output_col)
        return assembler.transform(encoder.fit(encoded_df).transform(encoded_df)).drop(
            *code_exprs, *vector_cols
        )


class _VocabularyEstimator(ColumnEstimator):
    suffix = param(
        "suffix", "ending of the output columns' names; if empty, inputs are replaced"
    )
    nullIsValue = param(
        "nullIsValue", "whether null, if it occurs, gets the column's last code"
    )
    broadcastBytes = param(
        "broadcastBytes", "largest vocabulary of one column to broadcast"
    )
    defaults = {
        "suffix": "",
        "nullIsValue": True,
        "broadcastBytes": MAX_BROADCAST_BYTES,
    }

    model_type: type[VocabularyModel]

    def _fit(self, dataset: DataFrame) -> VocabularyModel:
        names = self._columns(dataset, text_columns)
        counts_df = (count_values if self.get("nullIsValue") else present_values)(
            dataset, names
        )
        sort_order = [col("value_text").isNull(), *sort_key_fields(counts_df)]
        with bounded_tasks(select_columns(dataset, names)):
            vocab_df = with_global_position(
                counts_df, sort_order, "code", within="column_name"
            ).drop("sort_key")

        column_stats = {
            name: stats for name, *stats in _measure(vocab_df, names).collect()
        }
        columns = {}
        for name in names:
            size, text_bytes, n_rows, null_code = column_stats[name]
            can_broadcast = text_bytes + size * ENTRY_BYTES <= self.get(
                "broadcastBytes"
            )
            columns[name] = {
                "size": size,
                "null_code": null_code,
                "broadcast": can_broadcast,
                "hot_hashes": (
                    [] if can_broadcast else _hot_key_hashes(vocab_df, name, n_rows)
                ),
            }
        return self.model_type(vocab_df, columns=columns, suffix=self.get("suffix"))


def _measure(vocab_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return each column's vocabulary size, total string bytes, source row count and null code."""
    return aggregate_by_column(
        vocab_df,
        names,
        count("code"),
        zeroifnull(F.sum(octet_length("value_text"))),
        F.sum("n_rows"),
        F.max(when(col("value_text").isNull(), col("code"))),
    )


def _hot_key_hashes(vocab_df: DataFrame, name: str, n_rows: int) -> list[int]:
    """Collect the hashes of the column's hot keys. There are at most ``1 / HOT_KEY_THRESHOLD``."""
    hot_keys_df = vocab_df.filter(
        (col("column_name") == name) & (col("n_rows") >= n_rows * HOT_KEY_THRESHOLD)
    )
    return [
        key_hash for (key_hash,) in hot_keys_df.select(xxhash64("value_text")).collect()
    ]


class LabelEncoder(_VocabularyEstimator):
    """Assigns zero-based codes to each column's values, in code-point order with null last."""

    model_type = VocabularyModel


class OneHotEncoder(_VocabularyEstimator):
    """Assigns a one-hot slot to each value of each column, in ``LabelEncoder`` order."""

    defaults = {"suffix": "_slot"}
    model_type = OneHotModel
