"""A minimal acyclic finite-state transducer mapping words to id lists (Mihov and Maurel, 2001).

Outputs are pushed as close to the start state as possible and equivalent states are then merged,
so words share suffixes as well as prefixes. The file consists of a few flat arrays, so all workers
on a machine can share one memory-mapped copy.
"""

from collections.abc import Mapping, Sequence
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from tablewright.llm.arrays import (
    list_array,
    lengths_to_offsets,
    concat_ranges,
    get_string_buffers,
)

# This byte never occurs in valid UTF-8. It terminates every word, so that only arcs have outputs.
END_LABEL = 0xFF
MASKS_PER_STATE = 4

Output = tuple[int, ...]
Arcs = tuple[tuple[int, Output, int], ...]


def compile_transducer(word_to_ids: Mapping[str, Sequence[int]]) -> bytes:
    """Compile the mapping into the binary file format that ``Transducer`` reads."""
    states: dict[Arcs, int] = {(): 0}

    def build_state(
        entries: list[tuple[bytes, Output]], depth: int
    ) -> tuple[Output, int]:
        """Return the entries' common output prefix and the state after their shared input prefix."""
        if depth == len(entries[0][0]):
            return entries[0][1], 0
        branches = [
            (label, *build_state(list(group), depth + 1))
            for label, group in groupby(entries, key=lambda entry: entry[0][depth])
        ]
        common_output = commonprefix([output for _, output, _ in branches])
        arcs = tuple(
            (label, output[len(common_output) :], target)
            for label, output, target in branches
        )
        return common_output, states.setdefault(
            arcs if depth else tuple(branches), len(states)
        )

    entries = sorted(
        (word.encode() + bytes([END_LABEL]), tuple(ids))
        for word, ids in word_to_ids.items()
    )
    start_state = build_state(entries, 0)[1] if entries else 0
    return _pack_states(list(states), start_state)


def _pack_states(states: list[Arcs], start_state: int) -> bytes:
    """Serialize the states as flat arrays.

    Each state's labels are stored as a 256-bit mask. An arc's index is the number of set bits that
    precede its own.
    """
    masks = [0] * (MASKS_PER_STATE * len(states))
    targets, lengths, output_ids = [], [], []
    for state, arcs in enumerate(states):
        for label, output, target in arcs:
            masks[MASKS_PER_STATE * state + label // 64] |= 1 << label % 64
            targets.append(target)
            lengths.append(len(output))
            output_ids.extend(output)
    first_arcs = lengths_to_offsets([mask.bit_count() for mask in masks])[:-1]
    uint64_section = np.array([start_state, len(masks), len(targets), *masks], "<u8")
    int32_section = np.concatenate(
        (first_arcs, targets, lengths_to_offsets(lengths), output_ids)
    ).astype("<i4")
    return uint64_section.tobytes() + int32_section.tobytes()


class Transducer:
    """A compiled transducer backed by a memory-mapped file."""

    def __init__(self, path: str):
        buffer = np.asarray(np.memmap(path, mode="r"))
        self._start, n_masks, n_arcs = buffer[:24].view("<u8").tolist()
        masks, int32_section = np.split(buffer[24:], [8 * n_masks])
        self._masks = masks.view("<u8")
        self._first_arcs, self._targets, self._output_offsets, self._outputs = np.split(
            int32_section.view("<i4"), np.cumsum([n_masks, n_arcs, n_arcs + 1])
        )
        self.n_states = n_masks // MASKS_PER_STATE

    def lookup(self, words: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Look up all words in one vectorized traversal.

        Returns the ids of each word (empty if unknown) and a boolean mask of the known words.
        """
        offsets, data = get_string_buffers(words)
        data = np.insert(data, offsets[1:], END_LABEL)
        is_known = np.zeros(len(words), bool)
        active = np.arange(len(words))
        positions = offsets[:-1] + active
        states = np.full(len(words), self._start)
        output_words = [active[:0]]
        output_arcs = [active[:0]]
        while len(active):
            labels = data[positions]
            slots = MASKS_PER_STATE * states + (labels >> 6)
            masks = self._masks[slots]
            bits = np.uint64(1) << (labels & 63)
            matched = np.flatnonzero(masks & bits)
            arcs = (self._first_arcs[slots] + np.bitwise_count(masks & (bits - 1)))[
                matched
            ]
            active = active[matched]
            is_final = labels[matched] == END_LABEL
            has_output = self._output_offsets[arcs + 1] > self._output_offsets[arcs]
            output_words.append(active[has_output])
            output_arcs.append(arcs[has_output])
            is_known[active[is_final]] = True
            active = active[~is_final]
            positions = positions[matched[~is_final]] + 1
            states = self._targets[arcs[~is_final]]
        return (
            self._emit(
                np.concatenate(output_words), np.concatenate(output_arcs), is_known
            ),
            is_known,
        )

    def _emit(
        self, word_indices: np.ndarray, arcs: np.ndarray, is_known: np.ndarray
    ) -> pa.ListArray:
        order = np.argsort(word_indices, kind="stable")
        word_indices = word_indices[order]
        arcs = arcs[order]
        starts = self._output_offsets[arcs]
        lengths = (self._output_offsets[arcs + 1] - starts) * is_known[word_indices]
        offsets = lengths_to_offsets(
            np.bincount(word_indices, lengths, len(is_known)).astype(np.int64)
        )
        return list_array(offsets, self._outputs[concat_ranges(starts, lengths)])
