"""Schema-driven cleaning for any flat table."""

from collections.abc import Collection

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame

from tablewright.ml.imputers import TableImputer
from tablewright.ml.transforms import TextNormalizer
from tablewright.operators.columns import numeric_columns
from tablewright.operators.duplicates import materialize_distinct
from tablewright.operators.tidy import keep_non_negative


def build_cleaning_pipeline(keys: Collection[str] = ()) -> Pipeline:
    """Build a pipeline that imputes missing values, then trims and lowercases strings.

    Modes are computed before the strings are normalized.
    """
    exclude_cols = list(keys)
    return Pipeline(
        stages=[
            TableImputer(excludeCols=exclude_cols),
            TextNormalizer(excludeCols=exclude_cols),
        ]
    )


def clean_table(df: DataFrame, keys: Collection[str] = ()) -> DataFrame:
    """Deduplicate, impute, normalize strings, and drop rows with negative values, in that order.

    The order matters: negative values still count toward the medians, and rows that differ only in
    case or surrounding whitespace are not duplicates. Key columns are left unchanged. A column
    whose values are all missing raises an error.
    """
    deduped_df = materialize_distinct(df)
    cleaned_df = build_cleaning_pipeline(keys).fit(deduped_df).transform(deduped_df)
    return keep_non_negative(cleaned_df, numeric_columns(cleaned_df, keys))
