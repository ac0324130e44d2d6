"""Column expressions for parsing CSV lines and validating their fields.

Spark's CSV reader silently repairs malformed quoting, supports only one missing-value marker and
parses ``12d`` as a number. Validating incoming data requires stricter parsing.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    concat,
    length,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    when,
)
from pyspark.sql.types import DataType, IntegralType, NumericType

# Strings treated as missing values, in addition to the empty field.
MISSING_MARKERS = (
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_WELL_QUOTED_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_INTEGER = r"\A *+[+-]?[0-9]++ *+\z"
_NUMBER = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_BYTE_ORDER_MARK = "\\A\ufeff"


def split_raw_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Returns null if the quoting is malformed."""
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"), 1)
    return when(~line.contains('"'), split(line, ",", -1)).when(
        line.rlike(_WELL_QUOTED_LINE), quoted_fields
    )


def unquoted(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def quote_field(text: Column) -> Column:
    """Quote text as a CSV field, escaping embedded quotes. Inverse of ``unquoted``."""
    return concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))


def parse_header(line: Column) -> Column:
    """Parse a header into column names. An empty or malformed line yields an empty array."""
    header = nullif(regexp_replace(line, _BYTE_ORDER_MARK, ""), lit(""))
    return coalesce(transform(split_raw_fields(header), unquoted), array())


def nullify_duplicate_names(names: Column) -> Column:
    """Replace duplicate names with null, keeping the first occurrence."""
    return transform(names, lambda name, i: when(array_position(names, name) > i, name))


def field_text(field: Column) -> Column:
    """Return the unquoted field, or null if it is empty or a missing-value marker."""
    markers = ["", *MISSING_MARKERS]
    return when(
        ~field.isin(markers + [f'"{marker}"' for marker in markers]), unquoted(field)
    )


def is_number(text: Column) -> Column:
    """Check whether the text is a decimal number with an optional exponent."""
    return text.rlike(_NUMBER)


def is_integer(text: Column) -> Column:
    """Check whether the text is an integer that fits in 64 bits."""
    return text.rlike(_INTEGER) & text.try_cast("long").isNotNull()


def try_cast_text(text: Column, data_type: DataType) -> Column:
    """Cast the text to ``data_type``, returning null if it is not a valid value of that type."""
    value = text.try_cast(data_type)
    if isinstance(data_type, IntegralType):
        return when(text.rlike(_INTEGER), value)
    if isinstance(data_type, NumericType):
        return when(is_number(text), value)
    return value
