"""Exact byte-level BPE token counts for every prefix of a text, using dynamic programming.

Dropping the last token of a BPE encoding gives the encoding of the shorter text, and a token
sequence is a valid encoding if and only if every adjacent pair is (Berglund and van der Merwe,
2023). So among the tokens that end at a given byte, exactly one can follow the last token of the
preceding prefix, and the count at that byte is that prefix's count plus one.

The counts are returned as a column that can be persisted, so token budget checks and truncation
become plain column expressions.
"""

import re
from array import array
from functools import lru_cache
from itertools import compress
from operator import sub

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    element_at,
    get,
    least,
    lit,
    reverse,
    size,
    transform,
)
from tokenizers.pre_tokenizers import ByteLevel

from tablewright.llm.arrays import stack_rows
from tablewright.llm.merges import MergeTable, distribute_tokenizer
from tablewright.llm.text import text_or_empty
from tablewright.llm.workers import batch_column, memoize

CHUNK_CACHE_SIZE = 340_000
PAIR_CACHE_SIZE = 170_000

# Unicode whitespace characters.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SPACES = re.compile(f"[{_SPACE}]+")
_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]++")
# The pre-tokenizer always splits before a whitespace run and between a letter and punctuation,
# regardless of what follows. The resulting chunks can be counted independently and cached.
_CHUNK = re.compile(
    f"{_LATIN_WORD.pattern}(?=[.,;:!?])|[{_SPACE}]*+[^{_SPACE}]+|[{_SPACE}]+"
)
_IS_UTF8_START_BYTE = bytes(not 0x80 <= byte < 0xC0 for byte in range(256))
# Byte-level vocabularies map unprintable bytes to code points starting at 256.
_UNPRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_CODE_POINT_TO_BYTE = dict(enumerate(_UNPRINTABLE_BYTES, 256))


def with_prefix_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add or replace ``prefix_counts``, where index i counts the tokens in the first i code points.

    ``tokenizer_path`` points to a byte-level BPE file. Each prefix of the text is counted as if
    encoded on its own, with no special tokens added; a special token that appears in the text
    counts as one token. Null or empty text gives [0]. Every row, including duplicates, is counted
    in full and independently, and its other columns are preserved. Empty input gives empty output.
    """
    _require_byte_level(MergeTable(tokenizer_path))
    tokenizer_file = distribute_tokenizer(docs.sparkSession, tokenizer_path)

    def count_batch(texts: pa.Array) -> pa.Array:
        counter = _load_prefix_counter(tokenizer_file)
        return stack_rows(
            [counter.prefix_counts(text) for text in texts.to_pylist()], np.int32
        )

    counts = batch_column(count_batch, text_or_empty("text"), "array<int>")
    return docs.withColumn("prefix_counts", counts)


def total_tokens(counts: Column | str = "prefix_counts") -> Column:
    """Return the token count of the full text."""
    return element_at(counts, -1).cast("long")


def tokens_of_prefix(
    n_chars: Column | int, counts: Column | str = "prefix_counts"
) -> Column:
    """Return the token count of the first ``n_chars`` code points, or the full text if shorter."""
    return get(counts, least(lit(n_chars), size(counts) - 1).cast("int")).cast("long")


def longest_prefix(
    budget: Column | int, counts: Column | str = "prefix_counts"
) -> Column:
    """Return the length in code points of the longest prefix that fits in ``budget`` tokens.

    A negative budget gives 0. The search runs from the end, because a longer prefix can have fewer
    tokens than a shorter one.
    """
    within_budget = transform(counts, lambda n: (n <= budget) | (n == 0))
    return (size(counts) - array_position(reverse(within_budget), True)).cast("int")


def truncate(
    text: Column | str, budget: Column | int, counts: Column | str = "prefix_counts"
) -> Column:
    """Truncate the text to the longest prefix that fits in ``budget`` tokens."""
    return F.left(text, longest_prefix(budget, counts))


class PrefixCounter:
    """Computes prefix token counts for one vocabulary using dynamic programming."""

    def __init__(self, merge_table: MergeTable):
        self._table = merge_table
        self._origins: dict[int, tuple[int, int, int]] = {}
        self._tokens = ahocorasick.Automaton()
        reachable = {
            token_id for token, token_id in merge_table.ids.items() if len(token) == 1
        }
        for (left, right), (rank, merged) in merge_table.rules.items():
            if (
                left in reachable
                and right in reachable
                and self._stay_apart(left, right, rank)
            ):
                self._origins[merged] = (rank, left, right)
                reachable.add(merged)
        for token, token_id in merge_table.ids.items():
            if token_id in reachable:
                self._tokens.add_word(
                    token.translate(_CODE_POINT_TO_BYTE), (token_id, len(token))
                )
        self._tokens.make_automaton()
        self._may_follow = lru_cache(PAIR_CACHE_SIZE)(self._stay_apart)
        self._steps = memoize(self._chunk_steps, CHUNK_CACHE_SIZE)

    def prefix_counts(self, text: str) -> np.ndarray:
        parts, total = [np.zeros(1, np.int32)], 0
        for plain_text, special_token in self._table.split_specials(text):
            # A special token counts as plain text until the prefix includes its last character.
            chunks = _CHUNK.findall(plain_text + special_token[:-1])
            deltas = np.frombuffer(b"".join(map(self._steps, chunks)), np.intc)
            parts.append(total + np.cumsum(deltas, dtype=np.int32))
            if special_token:
                total += int(deltas[: len(plain_text)].sum()) + 1
                parts.append(np.array([total], np.int32))
        return np.concatenate(parts)

    def _chunk_steps(self, chunk: str) -> bytes:
        """Return the token count delta for each character, as packed integers."""
        is_single_piece = _LATIN_WORD.fullmatch(chunk)
        counts = (
            self._piece_counts(chunk) if is_single_piece else self._chunk_counts(chunk)
        )
        return array("i", map(sub, counts[1:], counts)).tobytes()

    def _chunk_counts(self, chunk: str) -> list[int]:
        spans = [span for _, span in self._table.splitter.pre_tokenize_str(chunk)]
        counts = [0]
        for start, end in spans:
            counts += [
                counts[start] + n for n in self._piece_counts(chunk[start:end])[1:]
            ]
        # Two kinds of prefix are pre-tokenized differently from the full text: trailing whitespace
        # keeps its last character, and the first two characters of a contraction such as 're are
        # split into two pieces.
        corrected = counts.copy()
        for start, end in spans:
            if end < len(chunk) and _SPACES.fullmatch(chunk, start, end + 1):
                corrected[end + 1] = (
                    counts[start] + self._piece_counts(chunk[start : end + 1])[-1]
                )
            elif chunk[start:end] in ("'re", "'ve", "'ll"):
                corrected[start + 2] = counts[start] + 2
        return corrected

    def _piece_counts(self, piece: str) -> list[int]:
        """Return the token count of each prefix of a pre-tokenized piece, including length 0."""
        counts = [0]
        last_tokens = []
        position = 0
        may_follow = self._may_follow
        for end, (token, length) in self._tokens.iter(piece.encode().decode("latin-1")):
            if end == position and (
                length > end or may_follow(last_tokens[-length], token)
            ):
                last_tokens.append(token)
                counts.append(counts[-length] + 1)
                position += 1
        if piece.isascii():
            return counts
        return list(
            compress(counts, piece.encode().translate(_IS_UTF8_START_BYTE) + b"\1")
        )

    def _stay_apart(
        self, left: int, right: int, rank_limit: float = float("inf")
    ) -> bool:
        """Return True if no merge ranked below ``rank_limit`` crosses the two tokens' boundary.

        The merges that produced the tokens are undone in reverse order. At each step, the two
        parts at the boundary must not be mergeable before another merge consumes one of them.
        """
        no_merge = (-1, -1, -1)
        while True:
            rule = self._table.rules.get((left, right))
            if rule and rule[0] < rank_limit:
                return False
            left_rank, _, left_suffix = self._origins.get(left, no_merge)
            right_rank, right_prefix, _ = self._origins.get(right, no_merge)
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_prefix, right_rank + 1
            else:
                return True


@lru_cache(1)
def _load_prefix_counter(tokenizer_file: str) -> PrefixCounter:
    return PrefixCounter(MergeTable(SparkFiles.get(tokenizer_file)))


def _require_byte_level(merge_table: MergeTable) -> None:
    splitter = merge_table.splitter
    is_supported = (
        isinstance(splitter, ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
    )
    if not is_supported or merge_table.normalizer or merge_table.word_end:
        raise ValueError("The tokenizer must be byte-level BPE without a normalizer")
