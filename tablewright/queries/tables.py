"""Input table names, schemas and loaders shared by the queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewright.ml.evaluation import ProblemSpec
from tablewright.operators.columns import ROW_NO, nan_to_null, select_columns
from tablewright.operators.duplicates import deduplicate, materialize_distinct
from tablewright.sources.inputs import MAX_BATCH_BYTES, read_stream

PASSENGERS = "passenger_list"
LATE_PASSENGERS = "late_passengers"
EXAMS = "exam_results"
STUDY = "study_records"
HOUSING = "housing"
CSV_FILES = "csv_files"

_PASSENGER_DDL = (
    "passenger_id long, survived long, pclass long, full_name string, sex string, age double, "
    "sibsp long, parch long, ticket string, fare double, cabin string, embarked string"
)
TABLE_DDL = {
    PASSENGERS: _PASSENGER_DDL,
    LATE_PASSENGERS: _PASSENGER_DDL,
    EXAMS: (
        "student_id long, study_hours long, attendance long, assignment_score long, exam_score long"
    ),
    STUDY: (
        "row_no long, study_hours double, attendance long, assignment_score long, exam_score long"
    ),
    HOUSING: (
        "row_no long, price long, area long, bedrooms long, bathrooms long, stories long, "
        "mainroad string, guestroom string, basement string, hotwaterheating string, "
        "airconditioning string, parking long, prefarea string, furnishingstatus string"
    ),
    CSV_FILES: (
        "file_id long, dataset string, file_name string, modified_at timestamp, csv_text string"
    ),
}

PASSENGER_KEY = "passenger_id"
PASSENGER_FEATURES = ("pclass", "age", "sibsp", "parch", "fare")
PASSENGER_NUMERIC_COLUMNS = ("survived", *PASSENGER_FEATURES)
PASSENGER_TEXT_COLUMNS = ("full_name", "sex", "ticket", "cabin", "embarked")
HOUSING_NUMERIC_COLUMNS = (
    "price",
    "area",
    "bedrooms",
    "bathrooms",
    "stories",
    "parking",
)
HOUSING_FLAG_COLUMNS = (
    "mainroad",
    "guestroom",
    "basement",
    "hotwaterheating",
    "airconditioning",
    "prefarea",
)
HOUSING_TEXT_COLUMNS = (*HOUSING_FLAG_COLUMNS, "furnishingstatus")
STUDY_FEATURES = ("study_hours", "attendance", "assignment_score")
SCORE = "exam_score"
SCORE_PROBLEM = ProblemSpec(STUDY_FEATURES, SCORE)


def data_schema(table: str) -> StructType:
    """Return a table's declared schema without the row number, which CSV files do not include."""
    return StructType(
        [f for f in StructType.fromDDL(TABLE_DDL[table]) if f.name != ROW_NO]
    )


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table, converting NaN to null."""
    return nan_to_null(spark.read.parquet(f"{data_dir}/{table}.parquet"))


def load_stream(
    spark: SparkSession, data_dir: str, table: str, max_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream a table using its declared schema, in micro-batches of about ``max_bytes``."""
    return read_stream(
        spark, f"{data_dir}/{table}.parquet", TABLE_DDL[table], max_bytes
    )


def load_distinct_passengers(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row per passenger with the key and ``columns``, materialized for reuse.

    Rows with the same ID are exact duplicates, so the other columns need not be read or compared.
    """
    selected_df = select_columns(
        load(spark, data_dir, PASSENGERS), [PASSENGER_KEY, *columns]
    )
    return materialize_distinct(selected_df)


def load_clean_study_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the study records, dropping incomplete rows and duplicates."""
    return deduplicate(SCORE_PROBLEM.complete_rows(load(spark, data_dir, STUDY)))


def materialize_study_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same rows as ``load_clean_study_records``, materialized for reuse."""
    return materialize_distinct(
        SCORE_PROBLEM.complete_rows(load(spark, data_dir, STUDY))
    )
