"""Exact-size train, validation and test splits and cross-validation folds.

``randomSplit`` gives only approximate sizes and depends on partitioning. Here a seeded hash of the
key defines a random row order, and ``select_ranks`` finds the hash at each split boundary.
Assigning a row to a split then only compares its hash with a few constants, so it needs no shuffle
and is deterministic when a task is recomputed.

Keys should be unique. The hash is one-to-one on integers, so distinct integer keys never collide;
rows with the same key are assigned to the same split.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    lit,
    posexplode,
    sqrt,
    width_bucket,
    xxhash64,
    zeroifnull,
)

from tablewright.errors import TooManyValuesError
from tablewright.functions.names import column
from tablewright.functions.numeric import integer_array, label_intervals
from tablewright.operators.order_statistics import (
    NUM_SUB_BUCKETS,
    RankSelection,
    SeriesSet,
    select_ranks,
)
from tablewright.operators.ranking import with_global_position

SEED = 42
TEST_FRACTION = 0.2
# Fraction of the non-test rows, which gives a 60/20/20 train/validation/test split.
VALID_FRACTION = 0.25
NUM_FOLDS = 5
NUM_REPEATS = 2
# Capped because class sizes and split boundaries become literals in the query plan.
MAX_CLASSES = 1_000

SPLIT = "split"
TEST, VALID, TRAIN = "test", "valid", "train"


def to_exact_fraction(share: float) -> Fraction:
    """Convert ``share`` to a fraction without float error, so that 0.2 of 15 rows is exactly 3."""
    if not 0 <= share <= 1:
        raise ValueError(f"A share must lie between 0 and 1, not {share}")
    return Fraction(share).limit_denominator(10**9)


def split_sizes(
    n: int, test_share: float = TEST_FRACTION, valid_share: float = 0
) -> dict[str, int]:
    """Return the split sizes for ``n`` rows. Test and validation sizes are rounded up."""
    n_test = math.ceil(n * to_exact_fraction(test_share))
    n_valid = math.ceil((n - n_test) * to_exact_fraction(valid_share))
    return {TEST: n_test, VALID: n_valid, TRAIN: n - n_test - n_valid}


def fold_sizes(n: int, n_folds: int = NUM_FOLDS) -> list[int]:
    """Return the fold sizes for ``n`` rows. The first ``n % n_folds`` folds get one extra row."""
    if n_folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, not {n_folds}")
    base_size, remainder = divmod(n, n_folds)
    return [base_size + (fold < remainder) for fold in range(n_folds)]


def apportion(total: int, weights: Sequence[int]) -> list[int]:
    """Allocate ``total`` by the largest remainder method. Ties go to the earlier weight."""
    quotas = [divmod(total * weight, sum(weights) or 1) for weight in weights]
    unallocated = total - sum(quotient for quotient, _ in quotas)
    rounded_up = set(
        sorted(range(len(quotas)), key=lambda index: -quotas[index][1])[:unallocated]
    )
    return [
        quotient + (index in rounded_up) for index, (quotient, _) in enumerate(quotas)
    ]


def stratified_sizes(
    class_sizes: Sequence[int],
    test_share: float = TEST_FRACTION,
    valid_share: float = 0,
) -> list[dict[str, int]]:
    """Allocate the overall ``split_sizes`` across the classes in proportion to their sizes."""
    sizes = split_sizes(sum(class_sizes), test_share, valid_share)
    non_test_sizes = apportion(sizes[VALID] + sizes[TRAIN], class_sizes)
    train_sizes = apportion(sizes[TRAIN], non_test_sizes)
    return [
        {TEST: n_rows - n_non_test, VALID: n_non_test - n_train, TRAIN: n_train}
        for n_rows, n_non_test, n_train in zip(class_sizes, non_test_sizes, train_sizes)
    ]


def random_sort_key(key: str, seed: int = SEED, repeat_no: int = 0) -> Column:
    """Return a pseudorandom sort key that depends only on the key, seed and repeat number."""
    return xxhash64(lit(seed), lit(repeat_no), column(key))


def _split_boundaries(
    series: SeriesSet, sizes: Sequence[Sequence[int]], bucket_expr: Column | None = None
) -> list[list[int | None]]:
    """Return, for each series, the starting value of every consecutive split after the first.

    The boundary is None for a split that starts past the last value.
    """
    ranks = [list(accumulate(series_sizes[:-1])) for series_sizes in sizes]
    selections = select_ranks(
        series, array(*map(_lookup_by_series, zip(*ranks))), bucket_expr
    )
    return [
        [
            selections.get(series_id, RankSelection()).values.get(rank)
            for rank in target_ranks
        ]
        for series_id, target_ranks in enumerate(ranks)
    ]


def _random_split_boundaries(
    hashes: SeriesSet, sizes: Sequence[Sequence[int]]
) -> list[list[int | None]]:
    """Compute ``_split_boundaries`` for ``random_sort_key`` hashes, usually in a single pass.

    Hashes are uniformly distributed, so a hash predicts its rank among n to within ``3 * sqrt(n)``.
    The histogram uses fine buckets within that margin of each boundary and coarse ones elsewhere.
    """
    *ranks, total = map(_lookup_by_series, zip(*map(accumulate, sizes)))
    expected_rank = (col("value") / 2.0**64 + 0.5) * total
    margin = 3 * sqrt(total)
    bucket_exprs = [
        width_bucket(expected_rank, rank - margin, rank + margin, NUM_SUB_BUCKETS)
        for rank in ranks
    ]
    return _split_boundaries(hashes, sizes, sum(bucket_exprs))


def _lookup_by_series(figures: Sequence[int]) -> Column:
    return integer_array(figures)[col("series")]


def with_split(
    df: DataFrame,
    key: str,
    test_share: float = TEST_FRACTION,
    valid_share: float = 0,
    seed: int = SEED,
) -> DataFrame:
    """Add a random ``split`` column: 'train', 'test' or, if ``valid_share`` is set, 'valid'."""
    sort_key = random_sort_key(key, seed)
    sizes = split_sizes(df.count(), test_share, valid_share)
    [boundaries] = _random_split_boundaries(
        SeriesSet(df, [sort_key]), [list(sizes.values())]
    )
    return df.withColumn(SPLIT, label_intervals(sort_key, boundaries, list(sizes)))


def with_stratified_split(
    df: DataFrame,
    key: str,
    label: str,
    test_share: float = TEST_FRACTION,
    valid_share: float = 0,
    seed: int = SEED,
    max_classes: int = MAX_CLASSES,
) -> DataFrame:
    """Like ``with_split``, but stratified by ``label``. Null labels form their own class."""
    classes, class_sizes = _class_labels_and_counts(df, label, max_classes)
    class_idx = zeroifnull(array_position(classes, column(label))).cast("int")
    sort_key = random_sort_key(key, seed)
    sizes = stratified_sizes(class_sizes, test_share, valid_share)
    class_series = SeriesSet(df, [sort_key], group=class_idx)
    boundaries = _random_split_boundaries(
        class_series, [list(by_split.values()) for by_split in sizes]
    )
    boundary_cols = [
        integer_array(by_class)[class_idx] for by_class in zip(*boundaries)
    ]
    return df.withColumn(
        SPLIT, label_intervals(sort_key, boundary_cols, [TEST, VALID, TRAIN])
    )


def _class_labels_and_counts(
    df: DataFrame, label: str, max_classes: int
) -> tuple[Column, list[int]]:
    """Return an array of the sorted non-null labels, and the class sizes with null's first."""
    counts_df = df.groupBy(column(label).alias("label")).count()
    sizes = dict(counts_df.orderBy("label").take(max_classes + 1))
    if len(sizes) > max_classes:
        raise TooManyValuesError(
            f"Cannot stratify by {label}: it has over {max_classes} classes"
        )
    n_unlabelled = sizes.pop(None, 0)
    classes = lit(list(sizes)).cast(
        f"array<{df.schema[label].dataType.simpleString()}>"
    )
    return classes, [n_unlabelled, *sizes.values()]


def shuffled_fold_columns(
    df: DataFrame,
    key: str,
    n_folds: int = NUM_FOLDS,
    n_repeats: int = 1,
    seed: int = SEED,
) -> list[Column]:
    """Return an independent random fold column per repeat. All repeats share the same scans."""
    sort_keys = [
        random_sort_key(key, seed, repeat_no) for repeat_no in range(n_repeats)
    ]
    boundaries = _random_split_boundaries(
        SeriesSet(df, sort_keys), [fold_sizes(df.count(), n_folds)] * n_repeats
    )
    return [
        label_intervals(sort_key, bounds, range(n_folds))
        for sort_key, bounds in zip(sort_keys, boundaries)
    ]


def with_folds(
    df: DataFrame, key: str, n_folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a random, zero-based ``fold`` column."""
    [fold] = shuffled_fold_columns(df, key, n_folds, 1, seed)
    return df.withColumn("fold", fold)


def with_repeated_folds(
    df: DataFrame,
    key: str,
    n_folds: int = NUM_FOLDS,
    n_repeats: int = NUM_REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """Explode each row into one row per ``repeat_no``, with its ``fold`` for that repeat."""
    assignments = array(*shuffled_fold_columns(df, key, n_folds, n_repeats, seed))
    return df.select("*", posexplode(assignments).alias("repeat_no", "fold"))


def ordered_split_index(df: DataFrame, key: str, sizes: Sequence[int]) -> Column:
    """Return the zero-based index of contiguous splits of ``sizes``, ordered by an integer key."""
    sort_key = column(key).cast("long")
    [boundaries] = _split_boundaries(SeriesSet(df, [sort_key]), [sizes])
    return label_intervals(sort_key, boundaries, range(len(sizes)))


def with_ordered_folds(df: DataFrame, key: str, n_folds: int = NUM_FOLDS) -> DataFrame:
    """Add each row's rank by key as ``row_pos``, and its contiguous ``fold``.

    Ranking requires a full sort. If only the fold is needed, ``ordered_split_index`` avoids it.
    """
    ranked_df = with_global_position(df, [column(key)], "row_pos")
    boundaries = list(accumulate(fold_sizes(df.count(), n_folds)[:-1]))
    return ranked_df.withColumn(
        "fold", label_intervals(col("row_pos"), boundaries, range(n_folds))
    )
