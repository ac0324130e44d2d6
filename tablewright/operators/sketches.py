"""Single-pass, fixed-memory approximations for when exact counts would shuffle too much data.

Each scan task builds its own sketches. They are merged in two stages, because the sketches from
a million tasks would overload a single final task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    map_from_arrays,
    spark_partition_id,
    zeroifnull,
)

from tablewright.functions.names import column, quoted
from tablewright.operators.columns import nan_to_null
from tablewright.operators.frequencies import aggregate_by_column

# 2^15 HyperLogLog registers give a standard error of 0.6%.
REGISTER_BITS = 15
# Maximum number of sketches per column after the first merge stage.
NUM_MERGE_GROUPS = 512


def estimated_distinct_counts(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return each column's exact non-missing count and approximate distinct count."""
    # Hash the values first, because the HLL sketch rejects doubles and ignores empty strings.
    agg_exprs = [
        f"""struct(count({col_ref}) AS n_values, hll_sketch_agg(
            nvl2({col_ref}, xxhash64({col_ref}), NULL), {REGISTER_BITS}) AS sketch)"""
        for col_ref in map(quoted, names)
    ]
    aggs_by_name = map_from_arrays(
        lit(list(names)), expr(f"array({', '.join(agg_exprs)})")
    )
    sketches_df = (
        _group_for_merge(nan_to_null(df))
        .agg(aggs_by_name.alias("columns"))
        .select(explode("columns").alias("column_name", "figures"))
        .select("column_name", "figures.*")
    )
    n_values = zeroifnull(F.sum("n_values"))
    estimate = least(hll_sketch_estimate(hll_union_agg("sketch")), n_values)
    return aggregate_by_column(
        sketches_df,
        names,
        n_values.alias("n_values"),
        estimate.alias("n_distinct_estimate"),
    )


def frequent_values(
    df: DataFrame, names: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Return the frequent values (heavy hitters) of string columns, with approximate counts.

    The result includes every value that makes up at least ``min_share`` of a column's non-null
    values, and none that makes up less than half of that.
    """
    # The sketch's error is below 3 / max_tracked of the value count, i.e. a tenth of ``min_share``.
    max_tracked = round(30 / min_share)
    k = round(2 / min_share)
    unpivoted_df = df.unpivot(
        [], [column(name) for name in names], "column_name", "value_text"
    )
    sketches_df = _group_for_merge(
        unpivoted_df.filter("value_text IS NOT NULL"), "column_name"
    ).agg(
        count("*").alias("n_values"),
        expr(f"approx_top_k_accumulate(value_text, {max_tracked})").alias("sketch"),
    )
    merged_df = sketches_df.groupBy("column_name").agg(
        F.sum("n_values").alias("n_values"),
        expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
    )
    top_k = expr(f"approx_top_k_estimate(sketch, {k})")
    return (
        merged_df.select("*", inline(top_k).alias("value_text", "n_rows_estimate"))
        .filter(col("n_rows_estimate") >= col("n_values") * (0.75 * min_share))
        .select("column_name", "value_text", "n_values", "n_rows_estimate")
    )


def _group_for_merge(df: DataFrame, *keys: str) -> GroupedData:
    return df.withColumn("_group", spark_partition_id() % NUM_MERGE_GROUPS).groupBy(
        "_group", *keys
    )
