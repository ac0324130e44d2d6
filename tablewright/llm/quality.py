"""Score document quality using ordinal regression with a cumulative logit link (McCullagh, 1980).

A single weight vector over hashed features scores each text, and ordered thresholds map the score
to grades: P(grade >= g) = sigmoid(score - threshold of g). During training, word features are scaled
by their log-count ratios (Wang and Manning, 2012), so rare but informative words can get a weight.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tablewright.llm.arrays import list_array, lengths_to_offsets, struct_array
from tablewright.llm.text import text_or_empty
from tablewright.llm.training import (
    SampleLimits,
    SparseRows,
    collect_features,
    labelled_sample,
    minimize,
    sigmoid,
)
from tablewright.llm.words import Words, chain_hashes, hash_strings
from tablewright.llm.workers import batch_column

WORD_BUCKETS = 2**22
SHAPE_BUCKETS = 2**14
REPETITION_BUCKET = WORD_BUCKETS + SHAPE_BUCKETS
N_BUCKETS = REPETITION_BUCKET + 1
# Word prefixes of these lengths are also features, so that ratings generalize to inflected forms.
STEM_CHARS = (5, 7)
# Pseudocount added for every word on both sides of a threshold.
SMOOTHING_COUNT = 4.0
# Fraction features are scaled up so that they are regularized less than individual word features.
FRACTION_SCALE = 10.0
DEFAULT_SAMPLE_LIMITS = SampleLimits(max_rows=20_000, max_bytes=48 * 2**20)
SCORES_SCHEMA = "expected_grade double, tail_probability double, keep boolean"


@dataclass(frozen=True)
class QualityModel:
    """Ordinal model with non-zero ``weights`` by bucket and a threshold for each grade but the lowest."""

    grades: np.ndarray
    thresholds: np.ndarray
    buckets: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        ratings: DataFrame,
        sample: SampleLimits = DEFAULT_SAMPLE_LIMITS,
        l1: float = 0.4,
        l2: float = 0.01,
    ) -> "QualityModel":
        """Train on ``ratings`` (doc_id, grade), where a higher integer grade is better.

        ``sample`` caps the rated documents used. The ``l1`` penalty zeroes most word weights, so
        that a few informative words have the same effect regardless of text length. Ratings with
        a null or without a matching text are skipped. If a document has several ratings, the
        lowest is used. With only one distinct grade, the model always predicts that grade.
        """
        labels = ratings.select("doc_id", col("grade").cast("long").alias("label"))
        with labelled_sample(docs, labels, sample) as examples:
            matrix, targets = collect_features(
                examples, _extract_feature_lists, N_BUCKETS
            )
        grades, ranks = np.unique(targets, return_inverse=True)
        if len(grades) < 2:
            return cls(grades, np.empty(0), np.empty(0, int), np.empty(0))
        matrix, buckets = matrix.compact(min_rows=3)
        scales = _log_count_ratios(matrix, ranks, is_word=buckets < WORD_BUCKETS)
        matrix = matrix.scale_columns(scales)
        weights, thresholds = _fit_cumulative_logit(matrix, ranks, l1, l2)
        return cls(
            grades, thresholds, buckets[weights != 0], (weights * scales)[weights != 0]
        )

    def score(
        self, text: Column | str, min_grade: int, min_probability: float = 0.5
    ) -> Column:
        """Return a struct of expected_grade, tail_probability (of ``min_grade`` or better) and keep.

        Null texts and texts without words get the lowest grade and probability 0, and are not kept.
        A model trained on no ratings returns null grades and keeps all texts that have words. The
        ``min_probability`` cutoff is inclusive. Each text is scored independently and without
        truncation, so duplicate rows get the same score and an empty table yields no scores.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            words = Words.split(texts)
            grade_probs = self._grade_chances(words)
            has_words = words.lengths > 0
            if len(self.grades):
                expected = np.where(
                    has_words, grade_probs @ self.grades, self.grades[0]
                )
                tail_prob = has_words * np.minimum(
                    grade_probs @ (self.grades >= min_grade), 1.0
                )
            else:
                expected = pa.nulls(len(texts), pa.float64())
                tail_prob = has_words * 1.0
            keep = has_words & (tail_prob >= min_probability)
            return struct_array(
                expected_grade=expected, tail_probability=tail_prob, keep=keep
            )

        return batch_column(score_batch, text_or_empty(text), SCORES_SCHEMA)

    def _grade_chances(self, words: Words) -> np.ndarray:
        weights = np.zeros(N_BUCKETS, np.float32)
        weights[self.buckets] = self.weights
        cutpoints = np.concatenate(([-np.inf], self.thresholds, [np.inf]))
        return -np.diff(
            sigmoid(_extract_features(words).times(weights)[:, None] - cutpoints),
            axis=1,
        )


def _extract_features(words: Words) -> SparseRows:
    """Build word and stem presence features, plus word shape and repeated bigram fractions."""
    vocabulary = words.vocabulary
    n_texts = len(words.lengths)
    length_norm = FRACTION_SCALE / np.maximum(words.lengths, 1)

    normalized = pc.utf8_lower(pc.ascii_trim(vocabulary, string.punctuation))
    stems = [pc.utf8_slice_codeunits(normalized, 0, n_chars) for n_chars in STEM_CHARS]
    form_hashes = np.stack([hash_strings(form) for form in (normalized, *stems)])
    word_rows, word_buckets, _ = words.tally(
        (form_hashes % WORD_BUCKETS)[:, words.codes]
    )
    shape_rows, shapes, shape_counts = words.tally(
        (_hash_word_shapes(vocabulary) % SHAPE_BUCKETS)[words.codes]
    )

    hashes = form_hashes[0, words.codes]
    prev_hashes = np.roll(hashes, 1)
    prev_hashes[words.offsets[:-1][words.lengths > 0]] = 0
    bigram_rows, _, bigram_counts = words.tally(
        chain_hashes(prev_hashes, hashes) >> np.uint64(32)
    )
    n_repeats = np.bincount(bigram_rows, bigram_counts - 1, n_texts)

    values = (
        np.ones(len(word_rows)),
        shape_counts * length_norm[shape_rows],
        n_repeats * length_norm,
    )
    return SparseRows(
        np.concatenate((word_rows, shape_rows, np.arange(n_texts))),
        np.concatenate(
            (word_buckets, WORD_BUCKETS + shapes, np.full(n_texts, REPETITION_BUCKET))
        ),
        np.concatenate(values, dtype=np.float32),
        (n_texts, N_BUCKETS),
    )


def _hash_word_shapes(vocabulary: pa.Array) -> np.ndarray:
    """Hash each word's case and punctuation pattern."""
    patterns = pc.replace_substring_regex(
        vocabulary, r"[\pL\pM\pN]+", "a"
    ).dictionary_encode()
    is_upper, is_lower = (
        predicate(vocabulary).cast(pa.uint64()).to_numpy()
        for predicate in (pc.utf8_is_upper, pc.utf8_is_lower)
    )
    hashes = hash_strings(patterns.dictionary)[patterns.indices.to_numpy()]
    return chain_hashes(hashes, 2 * is_upper + is_lower)


def _extract_feature_lists(texts: pa.Array) -> pa.StructArray:
    matrix = _extract_features(Words.split(texts))
    order = np.argsort(matrix.rows, kind="stable")
    offsets = lengths_to_offsets(np.bincount(matrix.rows, minlength=len(texts)))
    buckets = list_array(offsets, matrix.columns[order].astype(np.int32))
    return struct_array(
        buckets=buckets, values=list_array(offsets, matrix.values[order])
    )


def _log_count_ratios(
    matrix: SparseRows, ranks: np.ndarray, is_word: np.ndarray
) -> np.ndarray:
    """Return each word's absolute log-count ratio below vs. above a threshold; 1 for other features.

    The ratios are averaged over all thresholds, with more weight on those that split the data evenly.
    """
    ratios, split_weights = [], []
    for rank in range(ranks.max()):
        below, above = (
            matrix.transposed_times(mask) for mask in (ranks <= rank, ranks > rank)
        )
        frac_below = (below[is_word].sum() + 1) / ((below + above)[is_word].sum() + 2)
        ratios.append(
            np.log(
                (below / frac_below + SMOOTHING_COUNT)
                / (above / (1 - frac_below) + SMOOTHING_COUNT)
            )
        )
        split_weights.append(frac_below * (1 - frac_below))
    return np.where(
        is_word, np.abs(np.dot(split_weights, ratios)) / sum(split_weights), 1.0
    )


def _fit_cumulative_logit(
    matrix: SparseRows, ranks: np.ndarray, l1: float, l2: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights and thresholds that maximize the penalized likelihood.

    The gaps between thresholds are fitted in log space, which keeps the thresholds ordered. Features
    are mean-centered during optimization to decouple frequent words' weights from the thresholds.
    """
    n_rows, n_weights = matrix.shape
    n_thresholds = ranks.max()
    means = matrix.transposed_times(np.full(n_rows, 1 / n_rows))

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        gaps = np.exp(np.minimum(params[n_weights + 1 :], 30))
        return params[:n_weights], np.cumsum([params[n_weights], *gaps]), gaps

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds, gaps = unpack(params)
        cutpoints = np.concatenate(([-np.inf], thresholds, [np.inf]))
        scores = matrix.times(weights) - means @ weights
        logit_below = cutpoints[ranks] - scores
        logit_above = scores - cutpoints[ranks + 1]
        # P(grade) = sigmoid(-logit_below) * sigmoid(-logit_above) * (1 - exp(-gap)).
        # This form avoids catastrophic cancellation.
        interior_counts = np.bincount(ranks)[1:-1]
        gap_factors = -np.expm1(-np.maximum(gaps, 1e-12))
        loss = np.sum(np.logaddexp(0, logit_below) + np.logaddexp(0, logit_above))
        loss += l2 / 2 * weights @ weights - interior_counts @ np.log(gap_factors)

        p_below = sigmoid(logit_below)
        p_above = sigmoid(logit_above)
        weight_grad = matrix.transposed_times(p_above - p_below) - means * np.sum(
            p_above - p_below
        )
        threshold_grad = (
            np.bincount(ranks, p_below)[1:] - np.bincount(ranks, p_above)[:-1]
        )
        shift_grad = np.cumsum(threshold_grad[::-1])[::-1]
        log_gap_grad = (
            shift_grad[1:] - interior_counts * (1 - gap_factors) / gap_factors
        ) * gaps
        return loss, np.concatenate(
            (weight_grad + l2 * weights, shift_grad[:1], log_gap_grad)
        )

    penalties = np.concatenate((np.full(n_weights, l1), np.zeros(n_thresholds)))
    weights, thresholds, _ = unpack(
        minimize(objective, np.zeros(len(penalties)), penalties)
    )
    return weights, thresholds + means @ weights
