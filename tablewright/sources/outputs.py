"""Write and read a job's output tables, CSV files, reports and models."""

import logging
import re
from collections.abc import Mapping
from functools import partial

from pyspark.ml import Transformer
from pyspark.ml.util import DefaultParamsReader, MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewright.operators.columns import nan_to_null
from tablewright.session import run_concurrently
from tablewright.sources.filesystem import Location
from tablewright.sources.scratch import new_scratch_path

logger = logging.getLogger(__name__)

# RFC 4180 with a header. Spark's defaults would escape with backslashes and trim whitespace.
CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_OWNER_MARKER = "_tablewright"
_COMPLETE_MARKER = "_SUCCESS"
_OUTPUT_NAME_PATTERN = re.compile(r"\w[\w=-]*(/\w[\w=-]*)*")


def load_model(spark: SparkSession, path: str) -> Transformer:
    """Load a saved model, resolving its class from the saved metadata."""
    return DefaultParamsReader.loadParamsInstance(path, spark)


class OutputFolder:
    """A directory of named outputs. Writes overwrite by name, so jobs are safe to rerun.

    The directory must be new, empty or created by this class, and names are validated against path
    traversal. A mistyped path therefore never overwrites unrelated data.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        marker = Location(spark, self.path(_OWNER_MARKER))
        if not marker.exists():
            if not Location(spark, self.root).is_vacant():
                raise FileExistsError(
                    f"{root} holds other files; choose a new or empty folder"
                )
            marker.touch()

    @classmethod
    def at(cls, spark: SparkSession, root: str | None, label: str) -> "OutputFolder":
        """Open the output folder at ``root``, defaulting to a new one in the scratch directory."""
        return cls(spark, root or new_scratch_path(spark, label))

    def path(self, name: str) -> str:
        if not _OUTPUT_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"{name!r} cannot name an output; use letters, digits, '_' and '-'"
            )
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return Location(self.spark, self.path(name)).exists()

    def is_complete(self, name: str) -> bool:
        """Return whether the output has a ``_SUCCESS`` marker, meaning that its write finished."""
        return self.exists(f"{name}/{_COMPLETE_MARKER}")

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and return a DataFrame that reads it back."""
        df.write.mode("overwrite").parquet(self.path(name))
        logger.info("Wrote the table %s", self.path(name))
        return self.read_table(name, df.schema)

    def read_table(self, name: str, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path(name))

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write CSV files with headers and return a DataFrame that reads them back.

        Null, NaN and empty strings are written as empty fields. Other values round-trip exactly.
        """
        writer = nan_to_null(df).write.mode("overwrite").options(**CSV_WRITE_OPTIONS)
        writer.csv(self.path(name), emptyValue="")
        logger.info("Wrote the CSV files %s", self.path(name))
        return self.read_csv(name, df.schema)

    def read_csv(self, name: str, schema: StructType) -> DataFrame:
        reader = self.spark.read.schema(schema).options(**CSV_WRITE_OPTIONS)
        return reader.csv(self.path(name), multiLine=True, mode="FAILFAST")

    def write_csvs(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several CSV outputs concurrently and return DataFrames that read them back."""
        write_fns = [partial(self.write_csv, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, *write_fns)))

    def write_model(self, name: str, model: MLWritable) -> None:
        model.write().session(self.spark).overwrite().save(self.path(name))
        Location(self.spark, self.path(f"{name}/{_COMPLETE_MARKER}")).touch()
        logger.info("Saved the model %s", self.path(name))

    def read_model(self, name: str) -> Transformer:
        return load_model(self.spark, self.path(name))
