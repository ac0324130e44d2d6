"""Assign row numbers and select top rows without moving the table to a single partition."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    nanvl,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
)

from tablewright.functions.names import column
from tablewright.session import small_table
from tablewright.sources.scratch import Materializer, materialize


def with_global_position(
    df: DataFrame,
    order_by: Sequence[Column],
    output_col: str,
    within: str | None = None,
    store: Materializer = materialize,
) -> DataFrame:
    """Add a consecutive, zero-based row number in the given sort order.

    A global window would rank all rows in one task. Instead, rows are range-partitioned and sorted,
    numbered within each partition, and offset by the sizes of the preceding partitions. The sorted
    rows are materialized first, because range boundaries are sampled and would change if recomputed.

    ``within`` restarts the numbering for each value of a column that contains no nulls. It is
    intended for a small number of groups of any size, such as one group per column of a table.
    """
    group = column(within) if within else lit(0)
    temp_cols = {
        "_group": group,
        "_partition": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    sorted_df = store(
        df.orderBy(*([group] if within else []), *order_by).withColumns(temp_cols)
    )
    partition_stats = sorted_df.groupBy("_partition", "_group").agg(
        F.min("_serial"), count("*")
    )

    offsets, running_counts = [], Counter()
    for partition_id, group_key, min_id, n_rows in sorted(partition_stats.collect()):
        offsets.append((partition_id, group_key, running_counts[group_key] - min_id))
        running_counts[group_key] += n_rows

    # Safe to broadcast: one row per partition and group boundary, regardless of the row count.
    group_type = sorted_df.schema["_group"].dataType.simpleString()
    offsets_df = small_table(
        df.sparkSession, offsets, f"_partition int, _group {group_type}, _shift long"
    )
    return (
        sorted_df.join(broadcast(offsets_df), ["_partition", "_group"])
        .withColumn(output_col, expr("_serial + _shift"))
        .drop(*temp_cols, "_shift")
    )


def head_rows(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """Return the ``n`` rows with the lowest keys, numbered from 1 in ``row_pos``.

    Ties are broken by the remaining columns, so the result is independent of storage order.
    Only the key is read in full; predicate pushdown on it lets the second scan skip blocks.
    """
    [(max_key,)] = df.orderBy(column(key)).limit(n).agg(F.max(column(key))).collect()
    candidates_df = df.filter(column(key).isNull() | (column(key) <= lit(max_key)))
    sort_cols = [column(key), *[column(name) for name in df.columns if name != key]]
    head_df = candidates_df.orderBy(*sort_cols).limit(n)
    array_df = head_df.agg(sort_array(collect_list(struct(*sort_cols))).alias("rows"))
    return array_df.select(posexplode("rows")).select(
        (col("pos") + 1).alias("row_pos"),
        *[col("col")[name].alias(name) for name in df.columns],
    )


def best_row(df: DataFrame, score: Column, tie_breaker: str) -> DataFrame:
    """Return the row with the highest score, breaking ties by the lowest ``tie_breaker``."""
    score_or_null = nanvl(score.cast("double"), lit(None))
    return df.orderBy(score_or_null.desc_nulls_last(), column(tie_breaker)).limit(1)
