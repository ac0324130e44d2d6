"""Deduplicate lines across documents using only built-in Spark functions.

A line's dedup key is the line with ASCII whitespace trimmed and A-Z lowercased. Keys are identified
by a 128-bit hash, so only hashes and line numbers are shuffled until the texts are rebuilt.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    isnull,
    length,
    lit,
    md5,
    percentile_approx,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from tablewright.functions.names import quoted
from tablewright.llm.line_index import LineIndex
from tablewright.llm.shuffles import salted_join, materialize_and_cleanup
from tablewright.llm.text import ascii_lower, text_or_empty
from tablewright.session import union_all
from tablewright.sources.scratch import new_scratch_path, release

WHITE_SPACE = " \t\n\v\f\r"


def dedup_lines(
    docs: DataFrame,
    min_chars: int = 20,
    min_docs: int = 3,
    n_batches: int = 3,
    fan_in: int = 2,
) -> DataFrame:
    """Drop lines whose key has at least ``min_chars`` code points and occurs in ``min_docs`` or more documents.

    For each key, the document with the largest doc_id keeps its lines. Documents are therefore
    added to a ``LineIndex`` in ``n_batches`` descending id ranges, and a key's duplicates are
    dropped if it occurs in enough documents.

    Every input row is returned with its text rebuilt and with n_lines (before deduplication) and
    n_dropped added or replaced. A null or empty text counts as one empty line and is unchanged.
    Rows that share a doc_id count as one document. Rows with a null doc_id are neither counted nor
    deduplicated. Texts are never truncated, other columns pass through regardless of their names,
    and an empty input yields an empty result.
    """
    spark = docs.sparkSession
    occurrences = materialize_and_cleanup(extract_line_occurrences(docs, min_chars))
    index = LineIndex(spark, new_scratch_path(spark, "lines"), fan_in)
    id_ranges = _descending_id_ranges(occurrences, n_batches)
    batch_duplicates = [
        index.add(occurrences.filter(id_range), batch)
        for batch, id_range in enumerate(id_ranges)
    ]
    index.discard()

    duplicates = union_all(batch_duplicates)
    doc_counts = duplicates.groupBy("line_hash", "doc_id").count()
    is_frequent = (count("*") + 1 >= min_docs).alias("drop")
    key_stats = materialize_and_cleanup(
        doc_counts.groupBy("line_hash").agg(F.sum("count").alias("count"), is_frequent)
    )
    flagged = salted_join(
        duplicates, key_stats, "line_hash", spread_by="doc_id", counts=key_stats
    )
    result = _remove_lines(docs, flagged.filter("drop"))
    release(occurrences, key_stats, *batch_duplicates)
    return result


def dedup_batch(
    docs: DataFrame, index: LineIndex, batch: int, min_chars: int = 20
) -> DataFrame:
    """Incrementally deduplicate a new batch against ``index``.

    Drops every line owned by another document in this batch or an earlier one. The output has the
    same format as that of ``dedup_lines``. Earlier batches are not re-read.
    """
    occurrences = materialize_and_cleanup(extract_line_occurrences(docs, min_chars))
    duplicates = index.add(occurrences, batch)
    result = _remove_lines(docs, duplicates)
    release(occurrences, duplicates)
    return result


def extract_line_occurrences(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return (doc_id, version, line_no, line_hash) rows; version distinguishes texts sharing a doc_id."""
    texts = docs.select(col("doc_id").cast("long"), _text_version(), "text").dropna(
        subset="doc_id"
    )
    lines = texts.select(
        "doc_id", "version", posexplode(_split_lines("text")).alias("line_no", "line")
    )
    keys = lines.withColumn("line", btrim("line", lit(WHITE_SPACE)))
    keys = keys.filter(length("line") >= min_chars)
    line_hash = unhex(md5(ascii_lower(col("line")))).alias("line_hash")
    return keys.select("doc_id", "version", "line_no", line_hash)


def _text_version() -> Column:
    return xxhash64("text").alias("version")


def _split_lines(text: str) -> Column:
    return split(text_or_empty(text), "\n")


def _descending_id_ranges(occurrences: DataFrame, n_batches: int) -> list[Column]:
    """Return predicates that partition all doc_ids into descending ranges of roughly equal size.

    The deduplication result does not depend on the exact boundaries.
    """
    quantiles = [batch / n_batches for batch in range(n_batches)]
    boundaries = (
        occurrences.agg(percentile_approx("doc_id", quantiles, 100)).first()[0] or []
    )
    edges = [2**63, *sorted({-(2**63), *boundaries[1:]}, reverse=True)]
    return [col("doc_id").between(lower, upper - 1) for upper, lower in pairwise(edges)]


def _remove_lines(docs: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    line_numbers = lines_to_drop.groupBy("doc_id", "version").agg(
        collect_set("line_no").alias("gone")
    )
    rows = docs.select(struct("*").alias("row"), "doc_id", _text_version())
    rows = rows.join(
        materialize_and_cleanup(line_numbers).hint("shuffle_hash"),
        ["doc_id", "version"],
        "left",
    )

    def join_remaining_lines(lines: Column) -> Column:
        remaining = array_except(sequence(lit(0), size(lines) - 1), "gone")
        return array_join(transform(remaining, lambda line_no: lines[line_no]), "\n")

    # Bind the lines to a lambda argument so the text is split once, even if a later filter inlines
    # this expression.
    rebuilt = transform(array(_split_lines("row.text")), join_remaining_lines)[0]
    columns = {name: col(f"row.{quoted(name)}") for name in docs.columns} | {
        "text": when(isnull("gone"), col("row.text")).otherwise(rebuilt),
        "n_lines": size(_split_lines("row.text")).cast("long"),
        "n_dropped": coalesce(array_size("gone"), lit(0)).cast("long"),
    }
    return rows.select(*[value.alias(name) for name, value in columns.items()])
