"""Column expressions for document texts."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    translate,
    when,
)


def text_or_empty(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with replacement characters."""
    return coalesce(make_valid_utf8(text), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z. ``lower`` is much faster, but is equivalent only for ASCII text."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)
