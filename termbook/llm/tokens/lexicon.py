"""A minimal acyclic finite-state transducer (FST) from words to token ids, stored as a flat, memory-mappable array.

Ids are emitted on the earliest arc whose words all share them as an output prefix. States with identical
arcs are then deduplicated, so words share suffixes as well as prefixes (Mihov and Maurel, 2001).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from termbook.llm.support.arrays import (
    get_bytes_and_offsets,
    list_array,
    lengths_to_offsets,
    concat_ranges,
)

MAX_WORD_BYTES = 64

# An arc label is either a byte value or the end-of-word marker.
_END = 256
_LABELS = 257

_Entry = tuple[tuple[int, ...], tuple[int, ...]]


def compile_transducer(entries: Iterable[tuple[bytes, Sequence[int]]]) -> bytes:
    """Compile distinct words of up to ``MAX_WORD_BYTES`` and their token ids into a serialized FST.

    The format is little-endian int32: a header with the start state and arc count, then arrays of sorted
    arc keys (state and label combined), target states, output offsets and token ids.
    """
    states: dict[tuple, int] = {(): 0}

    def build_state(words: list[_Entry], depth: int, n_emitted: int) -> int:
        arcs = []
        for label, group in groupby(words, lambda entry: entry[0][depth]):
            group = list(group)
            output_prefix = (
                group[0][1]
                if len(group) == 1
                else commonprefix([ids for _, ids in group])
            )
            target = (
                0
                if label == _END
                else build_state(group, depth + 1, len(output_prefix))
            )
            arcs.append((label, target, output_prefix[n_emitted:]))
        return states.setdefault(tuple(arcs), len(states))

    start_state = build_state(
        sorted(((*word, _END), tuple(ids)) for word, ids in entries), 0, 0
    )
    keys = [
        state * _LABELS + label
        for arcs, state in states.items()
        for label, _, _ in arcs
    ]
    targets = [target for arcs in states for _, target, _ in arcs]
    outputs = [ids for arcs in states for _, _, ids in arcs]
    offsets = lengths_to_offsets(np.fromiter(map(len, outputs), int))
    ids = [token_id for output in outputs for token_id in output]
    return np.array(
        [start_state, len(keys), *keys, *targets, *offsets.tolist(), *ids], "<i4"
    ).tobytes()


class Transducer:
    """A compiled FST, memory-mapped read-only so that all workers on a machine share one copy."""

    def __init__(self, path: str) -> None:
        buffer = np.asarray(np.memmap(path, "<i4", "r"))
        self.start, n_arcs = buffer[:2].tolist()
        self.keys, self.targets, self.offsets, self.ids = np.split(
            buffer[2:], [n_arcs, 2 * n_arcs, 3 * n_arcs + 1]
        )

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return a mask of the known words and their token ids. Traversal is vectorized, one byte per step."""
        data, offsets = get_bytes_and_offsets(words)
        labels = np.insert(data.astype(np.int32), offsets[1:], _END)
        starts = offsets[:-1] + np.arange(len(words))
        path_lengths = np.diff(offsets) + 1
        matched_arcs = np.full(len(labels), -1, np.int32)

        positions = starts if len(self.keys) else starts[:0]
        states = np.full(len(positions), self.start, np.int32)
        while len(positions):
            search_keys = states * _LABELS + labels[positions]
            arcs = np.searchsorted(self.keys, search_keys, "right") - 1
            has_arc = self.keys[arcs] == search_keys
            matched_arcs[positions] = np.where(has_arc, arcs, -1)
            states = self.targets[arcs]
            is_active = has_arc & (states != 0)
            positions = positions[is_active] + 1
            states = states[is_active]

        is_known = matched_arcs[starts + path_lengths - 1] >= 0
        arcs = matched_arcs[concat_ranges(starts[is_known], path_lengths[is_known])]
        counts = self.offsets[arcs + 1] - self.offsets[arcs]
        ids = self.ids[
            concat_ranges(self.offsets[arcs[counts > 0]], counts[counts > 0])
        ]
        return is_known, list_array(
            ids, lengths_to_offsets(counts)[lengths_to_offsets(path_lengths[is_known])]
        )
