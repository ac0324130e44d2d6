"""Load a BPE vocabulary and its merge rules from a file in the ``tokenizers`` JSON format.

The normalizer and pre-tokenizer come from that library, so Unicode handling matches it exactly.
This module implements the encoding of words into token ids.
"""

import json
import os
import re
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tablewright.llm.arrays import list_array, lengths_to_offsets
from tablewright.sources.shipping import distribute_file

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
_TOMBSTONE = -1


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name)


def distribute_tokenizer(spark: SparkSession, path: str) -> str:
    """Distribute a local vocabulary file to the executors, so they do not need it preinstalled."""
    return distribute_file(spark, Path(path).read_bytes(), ".json")


class MergeTable:
    """BPE merge rules, where ``rules[left, right]`` is (rank, merged id).

    Lower ranks are merged first, and ties are resolved from left to right.
    """

    def __init__(self, path: str):
        config = json.loads(Path(path).read_bytes())
        model = config["model"]
        added_tokens = config["added_tokens"]
        _require_plain_bpe(model, added_tokens)
        self.ids: dict[str, int] = model["vocab"]
        self.word_end: str = model.get("end_of_word_suffix") or ""
        self.has_decoder = config["decoder"] is not None
        self.specials: dict[str, int] = {
            token["content"]: token["id"] for token in added_tokens
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self.rules = {
            (self.ids[left], self.ids[right]): (rank, self.ids[left + right])
            for rank, (left, right) in enumerate(pairs)
        }

        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        tokenizer = Tokenizer.from_str(
            json.dumps({**config, "model": empty_model, "added_tokens": []})
        )
        self.normalizer = tokenizer.normalizer
        self.splitter = tokenizer.pre_tokenizer
        longest_first = sorted(self.specials, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def split_specials(self, text: str) -> list[tuple[str, str]]:
        """Split text into (segment, following special token) pairs; the last token is empty."""
        parts = self._special.split(text)
        return list(zip(parts[::2], [*parts[1::2], ""]))

    def merge(self, piece: str) -> list[int]:
        """Encode one pre-tokenized piece of any length as token ids in O(n log n) time."""
        rules, ids = self.rules, self.ids
        tokens = [
            *map(ids.__getitem__, piece[:-1]),
            ids[piece[-1] + self.word_end],
            _TOMBSTONE,
        ]
        prev_pos = list(range(-1, len(piece)))
        next_pos = list(range(1, len(piece) + 1))
        heap = [
            (rule, pos)
            for pos, rule in enumerate(map(rules.get, pairwise(tokens)))
            if rule
        ]
        heapify(heap)
        while heap:
            rule, pos = heappop(heap)
            neighbor = next_pos[pos]
            if rules.get((tokens[pos], tokens[neighbor])) is not rule:
                continue
            merged_id = rule[1]
            left = prev_pos[pos]
            right = next_pos[neighbor]
            tokens[pos], tokens[neighbor] = merged_id, _TOMBSTONE
            next_pos[pos], prev_pos[right] = right, pos
            if rule := rules.get((tokens[left], merged_id)):
                heappush(heap, (rule, left))
            if rule := rules.get((merged_id, tokens[right])):
                heappush(heap, (rule, pos))
        return [token for token in tokens if token != _TOMBSTONE]

    def merge_in_step(self, pieces: list[str]) -> pa.ListArray:
        """Encode many short pieces with a vectorized ``merge``, one merge per piece per iteration."""
        inner_ids, final_ids, pairs, merged_ids = self._as_arrays
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        offsets = lengths_to_offsets(lengths)
        code_points = np.frombuffer("".join(pieces).encode("utf-32-le"), "<u4")
        tokens = inner_ids[code_points]
        tokens[offsets[1:] - 1] = final_ids[code_points[offsets[1:] - 1]]
        positions = np.arange(len(tokens))
        while len(positions):
            current = tokens[positions]
            bounds = lengths_to_offsets(lengths)
            ranks = pc.index_in(current << 32 | np.roll(current, -1), pairs).fill_null(
                len(pairs)
            )
            priorities = ranks.to_numpy().astype(np.int64) << 32 | np.arange(
                len(positions)
            )
            priorities[bounds[1:] - 1] = len(pairs) << 32
            best_ranks, best_idx = np.divmod(
                np.minimum.reduceat(priorities, bounds[:-1]), 2**32
            )
            can_merge = best_ranks < len(pairs)
            tokens[positions[best_idx[can_merge]]] = merged_ids[best_ranks[can_merge]]
            tokens[positions[best_idx[can_merge] + 1]] = _TOMBSTONE
            positions = positions[
                np.repeat(can_merge, lengths) & (tokens[positions] != _TOMBSTONE)
            ]
            lengths = lengths[can_merge] - 1
        is_live = tokens != _TOMBSTONE
        return list_array(
            lengths_to_offsets(is_live)[offsets], tokens[is_live].astype(np.int32)
        )

    @cached_property
    def _as_arrays(self) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]:
        """Lookup arrays: inner and word-final ids by code point, and pairs and merged ids by rank."""
        symbols = [
            chr(code_point)
            for code_point in range(1 + max(map(ord, "".join(self.ids))))
        ]
        return (
            np.array([self.ids.get(symbol, _TOMBSTONE) for symbol in symbols]),
            np.array(
                [self.ids.get(symbol + self.word_end, _TOMBSTONE) for symbol in symbols]
            ),
            pa.array([left << 32 | right for left, right in self.rules], pa.int64()),
            np.array([merged_id for _, merged_id in self.rules.values()]),
        )


def _require_plain_bpe(model: dict, added_tokens: list[dict]) -> None:
    options = ("dropout", "continuing_subword_prefix", "byte_fallback", "ignore_merges")
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    unsupported = [name for name in options if model.get(name)]
    unsupported += [
        name for name in flags if any(token[name] for token in added_tokens)
    ]
    if model["type"] != "BPE" or unsupported:
        raise ValueError(
            f"Only plain BPE is supported, not {model['type']} with {unsupported}"
        )
