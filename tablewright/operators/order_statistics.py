"""Find the exact k-th smallest value without sorting or shuffling the rows.

Medians, quartiles and exact-size random splits all reduce to this selection problem. Spark's
``percentile`` collects every distinct value in one task, and a sort shuffles the whole column.
This module uses iterative histogram refinement instead:

1. Build a histogram with each bucket's count, minimum and maximum. Cumulative counts identify the
   bucket that contains a target rank.
2. If that bucket has one distinct value, or the rank is its first or last, the rank is resolved.
3. Otherwise split only that bucket into equal-width sub-buckets and repeat.

Each pass is a scan with map-side aggregation, so even a skewed value that makes up a third of the
table shuffles as one row per task. Columns of small integers take one pass and most others two,
and later passes read only the columns with unresolved ranks. The bucket count is independent of
the row count, and only buckets that contain a target rank are collected to the driver.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, broadcast, expr, lit, posexplode

from tablewright.session import small_table

# Number of sub-buckets that each refinement pass splits a bucket into.
NUM_SUB_BUCKETS = 65_536
# Default first-pass bucketing for values of unknown scale. Buckets are 0.1% wide, so every integer
# up to 1,024 gets its own bucket.
_LOGARITHMIC_GRID = "floor(ln(abs(double(value)) + 1E-300) * 1024)"


@dataclass(frozen=True)
class SeriesSet:
    """Multiple numeric series in one DataFrame, indexed from 0.

    Attributes:
        values: One expression per series, either all doubles or all bigints. Nulls are ignored.
        group: Zero-based group index of each row. Each group has its own series, whose indices
            continue from those of the previous group.
        weight: Frequency weight of each row.
    """

    df: DataFrame
    values: Sequence[Column]
    group: Column | int = 0
    weight: Column | int = 1

    def stacked(self, series_ids: Collection[int] | None = None) -> DataFrame:
        """Unpivot to ``series``, ``value`` and ``weight``; may omit series not in ``series_ids``."""
        n_columns = len(self.values)
        selected = (
            range(n_columns)
            if series_ids is None
            else {idx % n_columns for idx in series_ids}
        )
        values = [
            value if idx in selected else lit(None)
            for idx, value in enumerate(self.values)
        ]
        return (
            self.df.select(
                lit(self.group), lit(self.weight), posexplode(array(*values))
            )
            .toDF("group_no", "weight", "value_no", "value")
            .filter("value IS NOT NULL")
            .selectExpr(
                f"group_no * {n_columns} + value_no AS series", "value", "weight"
            )
        )


@dataclass(frozen=True)
class RankSelection:
    """The value count of a series and its values at the requested zero-based ranks."""

    total: int = 0
    values: dict[int, float] = field(default_factory=dict)


def select_ranks(
    series: SeriesSet,
    ranks: Column,
    bucket_expr: Column | None = None,
    num_sub_buckets: int = NUM_SUB_BUCKETS,
    tolerance: float = 0,
) -> dict[int, RankSelection]:
    """Return the values at the given ranks for all series at once, omitting empty series.

    ``ranks`` is the array of target ranks, as an expression over the ``series`` and ``total``
    columns. ``bucket_expr`` assigns the first-pass buckets; it may depend on ``series`` and must
    be non-decreasing in ``value``. Bucketing that fits the data saves passes without changing the
    result. ``tolerance`` is the allowed rank error as a fraction of the total count.
    """
    selections: dict[int, RankSelection] = {}
    histogram = _grid_histogram(
        series, expr(_LOGARITHMIC_GRID) if bucket_expr is None else bucket_expr
    )
    while True:
        unresolved_buckets = []
        for bucket in _find_rank_buckets(histogram, ranks):
            resolved = _resolve_rank_values(bucket, tolerance * bucket.total)
            selections.setdefault(
                bucket.series, RankSelection(bucket.total)
            ).values.update(resolved)
            if len(resolved) < len(bucket.ranks):
                unresolved_buckets.append(bucket)
        if not unresolved_buckets:
            return selections
        histogram = _refined_histogram(series, unresolved_buckets, num_sub_buckets)


def _aggregate_buckets(values_df: DataFrame, *keys: Column | str) -> DataFrame:
    agg_exprs = ("sum(weight) AS size", "min(value) AS low", "max(value) AS high")
    return values_df.groupBy(*keys).agg(*map(expr, agg_exprs))


def _grid_histogram(series: SeriesSet, bucket_expr: Column) -> DataFrame:
    # Group by sign so that no bucket spans 0 and bucket widths cannot overflow.
    return _aggregate_buckets(
        series.stacked(), "series", expr("value >= 0"), bucket_expr
    ).selectExpr("*", "sum(size) OVER (PARTITION BY series) AS total", "0L AS before")


def _refined_histogram(
    series: SeriesSet, buckets: Sequence[Row], num_sub_buckets: int
) -> DataFrame:
    values_df = series.stacked({bucket.series for bucket in buckets})
    value_type = values_df.schema["value"].dataType.simpleString()
    bounds_df = small_table(
        values_df.sparkSession,
        [
            (bucket.series, bucket.total, bucket.start, bucket.low, bucket.high)
            for bucket in buckets
        ],
        f"series int, total long, before long, bottom {value_type}, top {value_type}",
    )
    # Safe to broadcast: at most one unresolved bucket per target rank, regardless of table size.
    in_range_df = values_df.join(broadcast(bounds_df), "series").filter(
        "value BETWEEN bottom AND top"
    )
    sub_bucket = expr(f"floor((value - bottom) / (top - bottom) * {num_sub_buckets})")
    return _aggregate_buckets(in_range_df, "series", "total", "before", sub_bucket)


def _find_rank_buckets(histogram: DataFrame, ranks: Column) -> list[Row]:
    cumsum = "sum(size) OVER (PARTITION BY series, before ORDER BY low ROWS UNBOUNDED PRECEDING)"
    bucket_ranks = (
        "array_distinct(filter(wanted, rank -> rank >= start AND rank < start + size))"
    )
    return (
        histogram.withColumns(
            {"start": expr(f"before + {cumsum} - size"), "wanted": ranks}
        )
        .selectExpr(
            "series",
            "total",
            "start",
            "size",
            "low",
            "high",
            f"{bucket_ranks} AS ranks",
        )
        .filter("cardinality(ranks) > 0")
        .collect()
    )


def _resolve_rank_values(bucket: Row, max_rank_error: float) -> dict[int, float]:
    """Resolve ranks within ``max_rank_error`` of a bucket edge, or all in a constant bucket."""
    if bucket.low == bucket.high:
        return dict.fromkeys(bucket.ranks, bucket.low)
    first = bucket.start
    last = bucket.start + bucket.size - 1
    nearest = {
        rank: min((rank - first, bucket.low), (last - rank, bucket.high))
        for rank in bucket.ranks
    }
    return {
        rank: value
        for rank, (distance, value) in nearest.items()
        if distance <= max_rank_error
    }
