"""Word shingle sets and prefix-filter signatures for set similarity joins.

Tokens are 64-bit shingle hashes. When tokens are sorted from rare to frequent, two similar sets
share a token in their prefixes. A frequent token would generate too many candidate pairs, so
frequent tokens are indexed in combinations of two or three, and the prefix is extended to
compensate (Wang et al., "Local similarity search for unstructured text", 2016).
"""

from collections import defaultdict
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import combinations, pairwise
from operator import xor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablewright.llm.words import Words, chain_hashes, hash_strings

# Maximum document frequency for indexing a token alone and in pairs. Above that, triples are used.
CLASS_LIMITS = (16, 1024)
PARITY_LONGS = 32
# In a class indexed by k-combinations, a group can have k - 1 shared tokens without a match.
_UNCOVERED_PER_GROUP = sum(range(len(CLASS_LIMITS) + 1))


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their shingle sets is at least ``threshold``."""

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)

    def __post_init__(self) -> None:
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator(10**6)
        )
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must be above 0 and up to 1"
            )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct tokens of each text.

        A text with at least one word but too few for a full shingle is padded to yield one token.
        """
        words = Words.split(pc.ascii_lower(texts))
        hashes, width = hash_strings(words.vocabulary)[words.codes], self.shingle_words
        padding = np.where(words.lengths > 0, np.maximum(width - words.lengths, 0), 0)
        hashes = np.insert(hashes, np.repeat(words.offsets[1:], padding), 0)
        offsets = words.offsets + np.concatenate(([0], np.cumsum(padding)))
        tokens = reduce(chain_hashes, (np.roll(hashes, -n) for n in range(width))).view(
            np.int64
        )
        sorted_rows = (
            np.sort(tokens[a : max(a, b - width + 1)]) for a, b in pairwise(offsets)
        )
        return [
            np.concatenate((row[:1], row[1:][row[1:] != row[:-1]]))
            for row in sorted_rows
        ]

    def min_overlap(self, size: int) -> int:
        """Return the minimum overlap with a matching set, which is also that set's minimum size."""
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def slack(self, size: int) -> int:
        """Return the maximum number of a set's tokens that can be missing from a matching set."""
        return size - self.min_overlap(size)

    def reach(self, size: int, n_missing: int) -> int:
        """Return the maximum size of a matching set that lacks ``n_missing`` of the tokens."""
        numerator = self.threshold.numerator
        denominator = self.threshold.denominator
        return (size - n_missing) * (numerator + denominator) // numerator - size

    def probe_length(self, size: int) -> int:
        """Return the length of the probe prefix, which is taken in hash order.

        The prefix is extended by the slack so that matching sets share much of it.
        """
        return min(size, 2 * self.slack(size) + 1)

    def max_private(self, size: int) -> int:
        """Return how many tokens can be unique to a set's probe prefix if the set has a match.

        The first n shared tokens are among the first slack + n tokens of either set, and both
        probe prefixes are that long when n is the smaller slack plus one.
        """
        return self.probe_length(size) - self.slack(self.min_overlap(size)) - 1

    def signatures(
        self, size: int, tokens: np.ndarray, doc_freqs: np.ndarray
    ) -> dict[int, int]:
        """Map each signature of the set to the ``reach`` of a pair that first matches on it.

        ``tokens`` are the tokens that also occur in other sets, and ``doc_freqs`` is the number of
        sets that contain each one.

        Tokens in a frequency class are hash-partitioned into groups and combined only within their
        group, which keeps the number of signatures linear in the set size. Until a signature
        matches, the other set shares fewer than k tokens of any group, so each additional token
        counts as missing from it. The prefix ends once the missing count exceeds the slack.
        """
        order = np.lexsort((tokens, doc_freqs))
        arities = 1 + np.searchsorted(CLASS_LIMITS, doc_freqs[order])
        sorted_tokens = list(zip(tokens[order].tolist(), arities.tolist()))
        slack = self.slack(size)
        min_missing: dict[int, int] = {}
        for n_groups in self._group_counts(size):
            groups, n_missing = defaultdict(list), size - len(tokens)
            for token, arity in sorted_tokens:
                if n_missing > slack:
                    break
                n_others = arity - 1 if n_groups else 0
                group_tokens = groups[arity, token % max(n_groups, 1)]
                for others in combinations(group_tokens, n_others):
                    signature = reduce(xor, others, token)
                    min_missing[signature] = min(
                        n_missing, min_missing.get(signature, n_missing)
                    )
                n_missing += len(group_tokens) >= n_others
                group_tokens.append(token)
        return {
            signature: self.reach(size, n_missing)
            for signature, n_missing in min_missing.items()
        }

    def _group_counts(self, size: int) -> set[int]:
        """Return the group counts to generate signatures for; 0 means single tokens only.

        Both sets in a pair use the count for the smaller set's size, rounded down to a power of
        two. The count is capped so that a sufficient overlap always includes a shared combination.
        """
        exponents = range(self.min_overlap(size).bit_length() - 1, size.bit_length())
        return {
            min(
                self.slack(2**n) // 2 + 1,
                (self.min_overlap(2**n) - 1) // _UNCOVERED_PER_GROUP,
            )
            for n in exponents
        }


def compute_parity_bitmap(tokens: np.ndarray) -> np.ndarray:
    """Return the parity bitmap of a token set.

    The Hamming distance between two bitmaps is at most the size of the sets' symmetric difference.
    """
    n_bits = 64 * PARITY_LONGS
    return np.packbits(np.bincount(tokens % n_bits, minlength=n_bits) % 2).view(
        np.int64
    )
