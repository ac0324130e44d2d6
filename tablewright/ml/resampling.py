"""Define train and test sets for holdout validation, cross-validation and learning curves.

A scheme is an integer column that assigns each row to one part. Train and test sets are unions of
parts, so no data is copied, and identical sets can be deduplicated and fitted only once.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tablewright.operators import splits
from tablewright.operators.splits import NUM_FOLDS, SEED, SPLIT, TEST, TEST_FRACTION

# Learning curve training sizes, as fractions of the smallest training set.
LEARNING_CURVE_FRACTIONS = (0.1, 0.325, 0.55, 0.775, 1.0)


@dataclass(frozen=True)
class Subset:
    """The rows whose value in the column ``scheme`` is one of ``parts``."""

    scheme: str
    parts: tuple[int, ...]

    @property
    def condition(self) -> str:
        return (
            f"{self.scheme} IN ({', '.join(map(str, self.parts))})"
            if self.parts
            else "false"
        )


@dataclass(frozen=True)
class Trial:
    """A train/test pair, with the labels that identify it in the results."""

    train: Subset
    test: Subset
    labels: tuple = ()


@dataclass(frozen=True)
class ResamplingPlan:
    """A DataFrame with scheme columns, the trials to run on it, and the trial label schema."""

    rows: DataFrame
    trials: Sequence[Trial]
    label_fields: Sequence[str] = ()

    @property
    def schemes(self) -> list[str]:
        subsets = [
            subset for trial in self.trials for subset in (trial.train, trial.test)
        ]
        return list(dict.fromkeys(subset.scheme for subset in subsets))


def _build_fold_trial(
    scheme: str, test_part: int, n_parts: int, labels: tuple = ()
) -> Trial:
    train_parts = tuple(part for part in range(n_parts) if part != test_part)
    return Trial(Subset(scheme, train_parts), Subset(scheme, (test_part,)), labels)


def holdout(
    df: DataFrame, key: str, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> ResamplingPlan:
    """Build a plan with one random train/test split, adding the ``split`` column to the rows."""
    split_df = splits.with_split(df, key, test_fraction, seed=seed)
    split_df = split_df.withColumn("_held_out", (col(SPLIT) == TEST).cast("int"))
    return ResamplingPlan(split_df, [_build_fold_trial("_held_out", 1, 2)])


def shuffled_folds(
    df: DataFrame, key: str, folds: int = NUM_FOLDS, repeats: int = 1, seed: int = SEED
) -> ResamplingPlan:
    """Build a shuffled k-fold plan with one trial per ``repeat_no`` and ``fold``."""
    schemes = [f"_fold_{repeat_no}" for repeat_no in range(repeats)]
    fold_cols = splits.shuffled_fold_columns(df, key, folds, repeats, seed)
    trials = [
        _build_fold_trial(scheme, fold, folds, (repeat_no, fold))
        for repeat_no, scheme in enumerate(schemes)
        for fold in range(folds)
    ]
    folds_df = df.withColumns(dict(zip(schemes, fold_cols)))
    return ResamplingPlan(folds_df, trials, ["repeat_no int", "fold int"])


def ordered_folds(df: DataFrame, key: str, folds: int = NUM_FOLDS) -> ResamplingPlan:
    """Build a k-fold plan with one trial per contiguous ``fold``, ordered by an integer key."""
    fold_col = splits.ordered_split_index(df, key, splits.fold_sizes(df.count(), folds))
    trials = [_build_fold_trial("_fold", fold, folds, (fold,)) for fold in range(folds)]
    return ResamplingPlan(df.withColumn("_fold", fold_col), trials, ["fold int"])


def learning_curve_splits(
    df: DataFrame,
    key: str,
    folds: int = NUM_FOLDS,
    fractions: Sequence[float] = LEARNING_CURVE_FRACTIONS,
) -> ResamplingPlan:
    """Build a learning curve plan over contiguous folds, ordered by an integer key.

    For each size and fold, a model is trained on the first ``train_size`` rows outside the fold.
    It is scored on those rows (``held_out`` false) and on the whole fold (``held_out`` true).
    """
    n_rows = df.count()
    fold_sizes = splits.fold_sizes(n_rows, folds)
    fold_spans = list(pairwise(accumulate(fold_sizes, initial=0)))
    sizes = [
        math.floor((n_rows - fold_sizes[0]) * splits.to_exact_fraction(f))
        for f in fractions
    ]

    def get_train_spans(size: int, start: int, end: int) -> list[tuple[int, int]]:
        return [(0, size)] if size <= start else [(0, start), (end, end + size - start)]

    # Split at every fold and training set boundary, so that each set is a union of segments.
    train_ends = {
        get_train_spans(size, *span)[-1][1] for size in sizes for span in fold_spans
    }
    segments = list(pairwise(sorted({0, *accumulate(fold_sizes), *train_ends}))) or [
        (0, 0)
    ]

    def spans_to_subset(spans: list[tuple[int, int]]) -> Subset:
        mask = [
            any(start <= offset < end for start, end in spans) for offset, _ in segments
        ]
        return Subset(
            "_segment", tuple(part for part, included in enumerate(mask) if included)
        )

    trials = []
    for size_no, size in enumerate(sizes, start=1):
        for fold, span in enumerate(fold_spans):
            train = spans_to_subset(get_train_spans(size, *span))
            trials.append(Trial(train, train, (size_no, size, fold, False)))
            trials.append(
                Trial(train, spans_to_subset([span]), (size_no, size, fold, True))
            )

    segment_col = splits.ordered_split_index(
        df, key, [end - start for start, end in segments]
    )
    label_fields = ["size_no int", "train_size long", "fold int", "held_out boolean"]
    return ResamplingPlan(df.withColumn("_segment", segment_col), trials, label_fields)
