"""Split texts into pieces so that identical windows get the same partition key (``route``) wherever they occur.

A window's anchor is the position of its minimizer, the byte n-gram with the smallest hash. It depends only on
the window's content. Adjacent windows usually share an anchor and are shuffled together as one piece.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from termbook.llm.support.arrays import (
    MULTIPLIERS,
    binary_array,
    sliding_uint64,
    mix64,
    lengths_to_offsets,
    is_run_start,
    lengths_to_row_indices,
    concat_ranges,
)

MIN_LENGTH, MAX_LENGTH = 8, 1024

_WINDOWS_PER_CHUNK = 1 << 16
_POSITION_MASK = np.uint64((1 << 17) - 1)


class Pieces(NamedTuple):
    """Runs of ``count`` consecutive windows at offset ``start`` in text ``row``. ``anchor`` is relative to ``start``."""

    row: np.ndarray
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    route: np.ndarray


@dataclass(frozen=True)
class Windows:
    """Sliding windows of ``length`` bytes."""

    length: int

    def __post_init__(self) -> None:
        if not MIN_LENGTH <= self.length <= MAX_LENGTH:
            raise ValueError(
                f"the length must be from {MIN_LENGTH} to {MAX_LENGTH} bytes"
            )

    @property
    def gram(self) -> int:
        return max(MIN_LENGTH, self.length // 3)

    @property
    def anchor_places(self) -> int:
        return self.length - self.gram + 1

    def pieces(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[Pieces, np.ndarray, np.ndarray]]:
        """Yield pieces that cover every window exactly once, in chunks of bounded size regardless of text length.

        Each item holds the pieces, the chunk of ``data`` that contains them, and their positions in that chunk.
        """
        for chunk_start in range(0, len(data) - self.length + 1, _WINDOWS_PER_CHUNK):
            chunk = data[
                chunk_start : chunk_start + _WINDOWS_PER_CHUNK + self.length - 1
            ]
            minimizers = self._smallest_grams(chunk)
            is_piece_start = is_run_start(minimizers)
            boundaries = (
                offsets[
                    slice(
                        *np.searchsorted(
                            offsets, [chunk_start, chunk_start + len(chunk)]
                        )
                    )
                ]
                - chunk_start
            )
            for split_points in (boundaries, boundaries - self.length + 1):
                is_piece_start[
                    split_points[
                        (split_points >= 0) & (split_points < len(is_piece_start))
                    ]
                ] = True

            positions = np.flatnonzero(is_piece_start)
            counts = np.diff(positions, append=len(is_piece_start))
            rows = np.searchsorted(offsets, chunk_start + positions, "right") - 1
            in_bounds = chunk_start + positions + self.length <= offsets[rows + 1]
            positions = positions[in_bounds]
            counts = counts[in_bounds]
            rows = rows[in_bounds]
            anchors = (minimizers[positions] & _POSITION_MASK).astype(
                np.int64
            ) - positions
            partition_keys = mix64(minimizers[positions] | _POSITION_MASK).view(
                np.int64
            )
            yield Pieces(
                rows,
                chunk_start + positions - offsets[rows],
                counts,
                anchors,
                partition_keys,
            ), chunk, positions

    def scatter(
        self,
        pieces: Pieces,
        chunk: np.ndarray,
        positions: np.ndarray,
        is_hot_key: np.ndarray,
    ) -> tuple[Pieces, np.ndarray]:
        """Mitigate skew by splitting pieces with hot keys into single windows, each keyed by a hash of all its bytes."""
        split_counts = np.where(is_hot_key, pieces.count, 1)
        piece_idx = lengths_to_row_indices(split_counts)
        window_idx = concat_ranges(0, split_counts)
        positions = positions[piece_idx] + window_idx
        partition_keys = pieces.route[piece_idx]
        is_split = is_hot_key[piece_idx]
        words = sliding_uint64(chunk)
        window_hashes = np.zeros(is_split.sum(), np.uint64)
        for offset in (*range(0, self.length - 8, 8), self.length - 8):
            window_hashes = mix64(window_hashes ^ words[positions[is_split] + offset])
        partition_keys[is_split] = window_hashes.view(np.int64)
        counts = np.where(is_split, 1, pieces.count[piece_idx])
        starts = pieces.start[piece_idx] + window_idx
        anchors = pieces.anchor[piece_idx] - window_idx
        return (
            Pieces(pieces.row[piece_idx], starts, counts, anchors, partition_keys),
            positions,
        )

    def contents(
        self, pieces: Pieces, chunk: np.ndarray, positions: np.ndarray
    ) -> pa.Array:
        """Return the bytes covered by each piece's windows."""
        sizes = pieces.count + self.length - 1
        max_size = int(sizes.max(initial=1))
        padded = np.concatenate([chunk, np.zeros(max_size, np.uint8)])
        rows = np.lib.stride_tricks.sliding_window_view(padded, max_size)[positions]
        in_bounds = (
            np.arange(max_size, dtype=np.int16) < sizes.astype(np.int16)[:, None]
        )
        return binary_array(rows[in_bounds], lengths_to_offsets(sizes))

    def _smallest_grams(self, chunk: np.ndarray) -> np.ndarray:
        """Return each window's minimizer hash, with its position in the low bits so ties resolve to the leftmost."""
        words = sliding_uint64(chunk).copy()
        num_ngrams = len(chunk) - self.gram + 1
        keys = words[:num_ngrams] * MULTIPLIERS[0]
        keys += words[self.gram - 8 :][:num_ngrams]
        keys *= MULTIPLIERS[1]
        keys &= ~_POSITION_MASK
        keys |= np.arange(num_ngrams, dtype=np.uint64)
        span = 1
        while step := min(span, self.anchor_places - span):
            keys = np.minimum(keys[:-step], keys[step:])
            span += step
        return keys
