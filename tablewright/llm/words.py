"""Tokenize and dictionary-encode texts so that each distinct word is processed once per batch."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tablewright.llm.arrays import lengths_to_offsets, offsets_to_row_indices

# The odd integer nearest to 2**64 divided by the golden ratio, as in Fibonacci hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts.

    Text ``i`` consists of the words ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Tokenize texts on ASCII whitespace. The input must not contain nulls."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_non_empty = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_non_empty).dictionary_encode()
        offsets = lengths_to_offsets(is_non_empty)[token_lists.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def tally(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count 32-bit values per text and return sorted (text index, value, count) arrays.

        ``values`` is either a 1-D array with one value per word or a 2-D array of such rows.
        """
        keys = offsets_to_row_indices(self.offsets) << 32 | values.astype(np.int64)
        keys, counts = np.unique(keys, return_counts=True)
        return keys >> 32, keys & 0xFFFFFFFF, counts


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string, deterministic across processes."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, values), np.uint64, len(values))


def chain_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise into order-sensitive hashes."""
    mixed = first * GOLDEN_RATIO_64 + second
    mixed ^= mixed >> np.uint64(32)
    mixed *= GOLDEN_RATIO_64
    return mixed ^ mixed >> np.uint64(29)
