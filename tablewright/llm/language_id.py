"""Two-stage language identification: predict the language family, then the language within it.

Both stages are one-vs-one ensembles of linear support vector machines (SVMs) on hashed byte n-grams.
Each within-family SVM is trained on only two languages, so its weights focus on the features that
distinguish closely related languages.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tablewright.llm.arrays import (
    offsets_to_row_indices,
    concat_ranges,
    stack_rows,
    get_string_buffers,
    struct_array,
)
from tablewright.llm.text import text_or_empty
from tablewright.llm.training import (
    SampleLimits,
    SparseRows,
    collect_features,
    labelled_sample,
    minimize,
    sigmoid,
)
from tablewright.llm.words import Words
from tablewright.llm.workers import batch_column

UNDETERMINED = "und"
# ISO 639-1 codes by family. Any unlisted language is treated as its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
}
BUCKET_BITS = 17
NULL_NGRAM_BUCKET = 2**BUCKET_BITS
MAX_NGRAM_LENGTH = 4
# Chosen so that a text on the SVM margin gets a confidence of 0.95.
CONFIDENCE_SLOPE = 3.0
DEFAULT_SAMPLE_LIMITS = SampleLimits(max_rows=4_000, max_bytes=8 * 2**20)

# Map non-letter ASCII characters to 0, which marks a word boundary.
_LETTER_BYTES = np.array(
    [b if b > 127 or chr(b).isalpha() else 0 for b in range(256)], np.uint32
)


class _NgramBatch:
    """N-gram features for a batch of texts.

    Each text is the weighted mean of the n-gram counts of its distinct words. A word is weighted
    by the square root of its count, so that a single repeated word cannot dominate.
    """

    def __init__(self, texts: pa.Array):
        words = Words.split(pc.utf8_lower(texts.cast(pa.string())))
        self.n_texts = len(texts)
        self.texts, self.words, counts = words.tally(words.codes)
        sqrt_counts = np.sqrt(counts)
        self.shares = sqrt_counts / np.bincount(self.texts, sqrt_counts)[self.texts]

        padded = pc.binary_join_element_wise(" ", words.vocabulary, " ", "")
        self.offsets, data = get_string_buffers(padded)
        letters = _LETTER_BYTES[data]
        bytes_left = self.offsets[1:][offsets_to_row_indices(self.offsets)] - np.arange(
            len(data)
        )
        packed, self.buckets = letters, []
        for length in range(2, MAX_NGRAM_LENGTH + 1):
            packed = packed << 8 | np.roll(letters, 1 - length)
            hashed = packed * np.uint32(0x9E3779B1) >> 32 - BUCKET_BITS
            self.buckets.append(
                np.where(
                    (bytes_left >= length) & (packed > 0), hashed, NULL_NGRAM_BUCKET
                )
            )

    def times(self, weights: np.ndarray) -> np.ndarray:
        byte_scores = sum(weights[buckets] for buckets in self.buckets)
        word_scores = np.add.reduceat(byte_scores, self.offsets[:-1])
        return np.bincount(
            self.texts, self.shares * word_scores[self.words], self.n_texts
        )

    def as_lists(self) -> pa.StructArray:
        lengths = np.diff(self.offsets)
        bucket_rows = []
        value_rows = []
        for start, end in pairwise(
            np.searchsorted(self.texts, np.arange(self.n_texts + 1))
        ):
            words = self.words[start:end]
            positions = concat_ranges(self.offsets[words], lengths[words])
            ngrams = np.concatenate([buckets[positions] for buckets in self.buckets])
            weights = np.tile(
                np.repeat(self.shares[start:end], lengths[words]), len(self.buckets)
            )
            unique_buckets, inverse = np.unique(
                ngrams[ngrams != NULL_NGRAM_BUCKET], return_inverse=True
            )
            bucket_rows.append(unique_buckets)
            value_rows.append(
                np.bincount(inverse, weights[ngrams != NULL_NGRAM_BUCKET])
            )
        buckets = stack_rows(bucket_rows, np.int32)
        return struct_array(buckets=buckets, values=stack_rows(value_rows, np.float32))


@dataclass(frozen=True)
class Tournament:
    """One-vs-one classifier with a linear SVM (weights, bias) for each pair of classes.

    A positive margin predicts the first class of the pair.
    """

    classes: tuple[str, ...]
    machines: dict[tuple[int, int], tuple[np.ndarray, float]]

    @classmethod
    def fit(cls, matrix: SparseRows, labels: np.ndarray, cost: float) -> "Tournament":
        classes, codes = np.unique(labels, return_inverse=True)
        svms = {}
        for first, second in combinations(range(len(classes)), 2):
            pair_mask = (codes == first) | (codes == second)
            signs = np.where(codes[pair_mask] == first, 1.0, -1.0)
            svms[first, second] = _fit_linear_svm(
                matrix.take_rows(pair_mask), signs, cost
            )
        return cls(tuple(classes), svms)

    def play(self, ngrams: _NgramBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the most votes and its lowest pairwise confidence, which breaks ties."""
        votes = np.zeros((len(self.classes), ngrams.n_texts))
        min_confidence = np.ones_like(votes)
        for (first, second), (weights, bias) in self.machines.items():
            probability = sigmoid(CONFIDENCE_SLOPE * (ngrams.times(weights) + bias))
            for class_idx, confidence in (
                (first, probability),
                (second, 1 - probability),
            ):
                votes[class_idx] += confidence > 0.5
                min_confidence[class_idx] = np.minimum(
                    min_confidence[class_idx], confidence
                )
        best_idx = np.argmax(votes + min_confidence, axis=0)
        return (
            np.array(self.classes, object)[best_idx],
            min_confidence[best_idx, np.arange(ngrams.n_texts)],
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """Hierarchical model with a family classifier and one language classifier per family."""

    between_families: Tournament
    within_family: dict[str, Tournament]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        families: Mapping[str, Sequence[str]] = FAMILIES,
        sample: SampleLimits = DEFAULT_SAMPLE_LIMITS,
        cost: float = 1.0,
    ) -> "LanguageIdentifier":
        """Train on a language-balanced sample of (doc_id, text, lang) rows, capped by ``sample``.

        Rows with a missing id, text or language are skipped.
        """
        labels = docs.select("doc_id", col("lang").alias("label"))
        with labelled_sample(docs, labels, sample, balanced=True) as examples:
            matrix, languages = collect_features(
                examples, _extract_ngram_features, NULL_NGRAM_BUCKET + 1
            )
        family_by_lang = {
            code: family for family, codes in families.items() for code in codes
        }
        family_labels = np.array(
            [family_by_lang.get(code, code) for code in languages], object
        )
        within_family = {
            family: Tournament.fit(
                matrix.take_rows(family_labels == family),
                languages[family_labels == family],
                cost,
            )
            for family in np.unique(family_labels)
        }
        return cls(Tournament.fit(matrix, family_labels, cost), within_family)

    def predict(self, text: Column | str) -> Column:
        """Return a struct of lang, family and score (the product of both stages' confidences).

        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model
        was trained on no languages. Exact ties are broken alphabetically. Each text is classified
        independently and without truncation, so duplicate rows get the same prediction and an
        empty table yields no predictions.
        """
        schema = "lang string, family string, score double"
        return batch_column(self._predict, text_or_empty(text), schema)

    def _predict(self, texts: pa.Array) -> pa.Array:
        languages, families = np.full((2, len(texts)), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if self.within_family and has_letter.any():
            ngrams = _NgramBatch(texts)
            family_preds, family_scores = self.between_families.play(ngrams)
            for family in set(family_preds[has_letter]):
                in_family = has_letter & (family_preds == family)
                lang_preds, lang_scores = self.within_family[family].play(ngrams)
                languages[in_family], families[in_family] = (
                    lang_preds[in_family],
                    family,
                )
                scores[in_family] = (family_scores * lang_scores)[in_family]
        return struct_array(lang=languages, family=families, score=scores)


def _extract_ngram_features(texts: pa.Array) -> pa.StructArray:
    return _NgramBatch(texts).as_lists()


def _fit_linear_svm(
    matrix: SparseRows, signs: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Solve the primal problem of a linear support vector machine with squared hinge loss."""
    weights = np.zeros(matrix.shape[1], np.float32)
    matrix, buckets = matrix.compact()

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        coefs, bias = params[:-1], params[-1]
        slack = np.maximum(1 - signs * (matrix.times(coefs) + bias), 0)
        score_grad = -2 * cost * signs * slack
        gradient = np.append(
            coefs + matrix.transposed_times(score_grad), score_grad.sum()
        )
        return coefs @ coefs / 2 + cost * slack @ slack, gradient

    solution = minimize(objective, np.zeros(len(buckets) + 1))
    weights[buckets] = solution[:-1]
    return weights, float(solution[-1])
