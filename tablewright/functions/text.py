"""Row-wise text functions. Each reads the whole text and leaves null as null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    collate,
    get,
    length,
    lit,
    lower,
    regexp_extract_all,
)

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A title in a name: letters between a space and a full stop, as in "Surname, Mrs. Given".
TITLE_PATTERN = r" ([A-Za-z]+)\."


def strip(text: Column) -> Column:
    """Remove Unicode white space from both ends, where ``trim`` would only remove spaces."""
    return btrim(text, lit(WHITE_SPACE))


def lowercase(text: Column) -> Column:
    """Lowercase by Unicode's default rules, where plain ``lower`` follows the JVM's locale."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")


def normalized(text: Column) -> Column:
    """Strip and lowercase, so that spellings of one category fall together."""
    return lowercase(strip(text))


def extract_first_match(text: Column, pattern: str) -> Column:
    """Group 1 of the pattern's first match, or null if the pattern does not match."""
    return get(regexp_extract_all(text, lit(pattern), 1), 0)


def text_length(value: Column) -> Column:
    """The number of code points in the value, written as text."""
    return length(value.cast("string"))
