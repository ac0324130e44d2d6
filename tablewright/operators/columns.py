"""Select, validate and cast columns. These helpers only read the schema and trigger no job."""

import re
from collections.abc import Callable, Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat, expr, lit, raise_error, when
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from tablewright.errors import DataError, MissingColumnError
from tablewright.functions.names import column, quoted

# Row position, used as a surrogate key when the source has no key. Not treated as a data column.
ROW_NO = "row_no"
# Column metadata that distinguishes a reader-generated row number from one in the source data.
GENERATED_METADATA = {"generated": True}
# Matches names such as id, passenger_id, "Order Key" and PassengerId, but not "paid".
_KEY_NAME_PATTERN = re.compile(r"(?i:(^|[\W_])(id|key))$|[a-z](Id|ID|Key)$")

# Candidate target columns, in order of precedence.
DEFAULT_TARGETS = ("survived", "price")


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``MissingColumnError`` listing any of the given columns that are missing."""
    available_cols = df.columns
    if missing_cols := [name for name in names if name not in available_cols]:
        raise MissingColumnError(
            f"The input lacks the columns {missing_cols}; it has {available_cols}"
        )


def source_columns(df: DataFrame) -> list[str]:
    """Return all column names except a reader-generated row number."""
    return [field.name for field in df.schema if field.metadata != GENERATED_METADATA]


def infer_source_key(df: DataFrame) -> str | None:
    """Return the first source column if its name looks like a key, otherwise None."""
    first_col = next(iter(source_columns(df)), "")
    return (
        first_col
        if first_col == ROW_NO or _KEY_NAME_PATTERN.search(first_col)
        else None
    )


def resolve_key(
    df: DataFrame, key: str | None = None, target: str | None = None
) -> str:
    """Return ``key`` if given, falling back to ``infer_source_key`` and then the row number.

    Raises ``DataError`` if the resolved key is also the target.
    """
    key = key or infer_source_key(df) or (ROW_NO if ROW_NO in df.columns else None)
    if key is None:
        raise MissingColumnError(
            f"The input has no {ROW_NO}, and its first column is not named like an id; "
            f"name the key among {df.columns}"
        )
    require_columns(df, [key])
    if key == target:
        raise DataError(f"The column {key} cannot be both the key and the target")
    return key


def apply_key(df: DataFrame, key: str) -> DataFrame:
    """Validate that the key column exists, and drop the row number unless it is the key."""
    require_columns(df, [key])
    return df if key == ROW_NO else df.drop(ROW_NO)


def data_columns(df: DataFrame) -> list[str]:
    """Return all column names except the row number."""
    return [name for name in df.columns if name != ROW_NO]


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the numeric column names in schema order, excluding booleans and the row number."""
    return _columns_of_type(df, NumericType, exclude)


def floating_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of float and double columns, which can hold NaN, in schema order."""
    return _columns_of_type(df, (FloatType, DoubleType), exclude)


def text_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the string column names in schema order."""
    return _columns_of_type(df, StringType, exclude)


def _columns_of_type(
    df: DataFrame, data_type: type | tuple[type, ...], exclude: Collection[str]
) -> list[str]:
    excluded_cols = {ROW_NO, *exclude}
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, data_type) and f.name not in excluded_cols
    ]


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the given columns."""
    require_columns(df, names)
    return df.selectExpr(*map(quoted, names))


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the given columns. Unlike ``DataFrame.drop``, raise an error if any is missing."""
    require_columns(df, names)
    return df.drop(*names)


def transform_columns(
    df: DataFrame, names: Iterable[str], func: Callable[[Column], Column]
) -> DataFrame:
    """Replace each of the given columns with the result of applying ``func`` to it."""
    return df.withColumns({name: func(column(name)) for name in names})


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, since Spark otherwise treats NaN as the largest number."""
    if names := floating_columns(df):
        return df.withColumns(
            {
                name: expr(f"if(isnan({quoted(name)}), NULL, {quoted(name)})")
                for name in names
            }
        )
    return df


def cast_numeric(
    df: DataFrame, names: Sequence[str], data_type: str = "double"
) -> DataFrame:
    """Cast columns to a numeric type. Invalid values fail the job regardless of ANSI mode."""

    def cast_or_raise(name: str) -> Column:
        value = column(name)
        error_message = concat(
            lit(f"Column {name} holds a non-number: "), value.cast("string")
        )
        error_expr = when(value.isNotNull(), raise_error(error_message))
        return coalesce(value.try_cast(data_type), error_expr)

    require_columns(df, names)
    return df.withColumns({name: cast_or_raise(name) for name in names})


def resolve_target(df: DataFrame, candidates: Sequence[str] = DEFAULT_TARGETS) -> str:
    """Return the first candidate target column present in the DataFrame."""
    for name in candidates:
        if name in df.columns:
            return name
    raise MissingColumnError(
        f"The input has none of the target columns {list(candidates)}"
    )


def split_features_target(
    df: DataFrame, key: str, target: str
) -> tuple[DataFrame, DataFrame]:
    """Split into features and target. Both keep the join key, as row order is not guaranteed."""
    return drop_columns(df, [target]), select_columns(df, [key, target])
