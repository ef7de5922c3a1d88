"""A byte-level BPE vocabulary: loading, exact encoding of words, and decoding."""

from __future__ import annotations

import heapq
import json
from collections.abc import Mapping, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa

from termbook.llm.support.arrays import (
    binary_array,
    get_bytes_and_offsets,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    get_values_and_offsets,
)

# Bytes that map to the same code point in a vocabulary file. The rest map to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted(set(range(0x100)) - set(_PRINTABLE)))
}

# Vectorized merging is quadratic in word length, so longer words use a heap-based merge.
_MAX_BATCHED_WORD_BYTES = 48


class Vocabulary:
    """A BPE vocabulary. ``tokens`` holds each id's bytes; ``merges`` holds (left, right, merged) ids by ascending rank."""

    def __init__(
        self,
        tokens: Sequence[bytes],
        merges: Sequence[tuple[int, int, int]],
        special_tokens: Mapping[bytes, int],
    ) -> None:
        self.tokens = pa.array(tokens, pa.binary())
        self.special_tokens = dict(special_tokens)
        byte_to_id = {
            token[0]: token_id
            for token_id, token in enumerate(tokens)
            if len(token) == 1
        }
        self._byte_ids = np.array([byte_to_id[byte] for byte in range(0x100)], np.int32)
        left, right, self._merged = np.array(merges, np.int32).reshape(-1, 3).T
        self._never = len(merges)
        pairs = np.append(self._pair(left, right), np.iinfo(np.int64).max)
        self._pair_ranks = np.argsort(pairs, kind="stable").astype(np.int32)
        self._pairs = pairs[self._pair_ranks]
        self._byte_pair_ranks = self._ranks(self._byte_ids[:, None], self._byte_ids)

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Load a ``tokenizers`` JSON file from the submitting machine. Only plain byte-level BPE is accepted."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        added_tokens = spec["added_tokens"]
        unsupported_options = [
            spec["normalizer"],
            pre_tokenizer.get("add_prefix_space"),
            not pre_tokenizer.get("use_regex", True),
            *map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            ),
            *(
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip")
            ),
        ]
        if (
            pre_tokenizer.get("type") != "ByteLevel"
            or "merges" not in model
            or any(unsupported_options)
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = model["vocab"]
        special_tokens = {
            token["content"].encode(): token["id"] for token in added_tokens
        }
        tokens = {
            token_id: bytes(_CHAR_TO_BYTE[char] for char in token)
            for token, token_id in vocab.items()
        }
        tokens |= {token_id: token for token, token_id in special_tokens.items()}
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        return cls(
            [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)],
            merges,
            special_tokens,
        )

    def merge(self, words: pa.Array) -> pa.Array:
        """Encode each word's bytes as token ids by merging the leftmost lowest-rank pair until no merge applies."""
        data, offsets = get_bytes_and_offsets(words)
        starts, lengths = offsets[:-1], np.diff(offsets)
        # Each word's merged ids are written in place over the start of its byte ids.
        ids, counts = self._byte_ids[data], lengths.copy()
        for i in np.flatnonzero(lengths > _MAX_BATCHED_WORD_BYTES):
            merged = self._merge_by_heap(ids[starts[i] : offsets[i + 1]].tolist())
            ids[starts[i] : starts[i] + len(merged)], counts[i] = merged, len(merged)

        # Batch words of equal length as matrix rows. After each merge, they join the batch of the next shorter length.
        max_width = int(
            lengths.max(initial=1, where=lengths <= _MAX_BATCHED_WORD_BYTES)
        )
        rows = np.empty(0, int)
        symbols = np.empty((0, max_width), np.int32)
        ranks = np.empty((0, max_width - 1), np.int32)
        for width in range(max_width, 0, -1):
            new_rows = np.flatnonzero(lengths == width)
            word_bytes = data[starts[new_rows, None] + np.arange(width)]
            rows = np.concatenate([rows, new_rows])
            symbols = np.concatenate([symbols, self._byte_ids[word_bytes]])
            ranks = np.concatenate(
                [ranks, self._byte_pair_ranks[word_bytes[:, :-1], word_bytes[:, 1:]]]
            )
            done = (ranks == self._never).all(axis=1)
            ids[starts[rows[done], None] + np.arange(width)], counts[rows[done]] = (
                symbols[done],
                width,
            )
            if width > 1:
                rows, (symbols, ranks) = rows[~done], self._merge_best_pairs(
                    symbols[~done], ranks[~done]
                )
        return list_array(
            ids[concat_ranges(starts, counts)], lengths_to_offsets(counts)
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to text. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        ids, offsets = get_values_and_offsets(id_lists)
        is_known = (ids >= 0) & (ids < len(self.tokens))
        data, byte_offsets = get_bytes_and_offsets(
            self.tokens.take(ids[is_known].astype(np.int32))
        )
        contents = binary_array(
            data,
            byte_offsets[offsets - np.searchsorted(np.flatnonzero(~is_known), offsets)],
        )
        return pa.array(
            [content.decode(errors="replace") for content in contents.to_pylist()],
            pa.string(),
        )

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = self._pair(left, right)
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs,
            self._pair_ranks[indices],
            np.int32(self._never),
        )

    def _merge_best_pairs(
        self, symbols: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the lowest-rank pair in each row and look up the ranks of the two new adjacent pairs."""
        n_rows, width = ranks.shape
        rows = np.arange(n_rows)
        best_pos = ranks.argmin(axis=1)
        merged = self._merged[ranks[rows, best_pos]]
        is_before = np.arange(width) < best_pos[:, None]
        symbols = np.where(is_before, symbols[:, :-1], symbols[:, 1:])
        symbols[rows, best_pos] = merged
        ranks = np.where(is_before[:, :-1], ranks[:, :-1], ranks[:, 1:])
        for pair_pos in (best_pos - 1, best_pos):
            valid_rows = np.flatnonzero((pair_pos >= 0) & (pair_pos < width - 1))
            cols = pair_pos[valid_rows]
            ranks[valid_rows, cols] = self._ranks(
                symbols[valid_rows, cols], symbols[valid_rows, cols + 1]
            )
        return symbols, ranks

    @cached_property
    def _rank_of_pair(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._pair_ranks.tolist()))

    def _merge_by_heap(self, symbols: list[int]) -> list[int]:
        """Apply merges to one word of any length. Heap entries pack a rank and a position; stale ones are skipped."""
        length, tombstone = len(symbols), -1
        prev_pos = np.arange(-1, length).data
        next_pos = np.arange(1, length + 1).data

        def get_rank(pos: int) -> int | None:
            has_pair = pos >= 0 and symbols[pos] != tombstone and next_pos[pos] < length
            return (
                self._rank_of_pair.get(symbols[pos] << 32 | symbols[next_pos[pos]])
                if has_pair
                else None
            )

        heap = sorted(
            rank << 32 | pos
            for pos in range(length)
            if (rank := get_rank(pos)) is not None
        )
        while heap:
            rank, pos = divmod(heapq.heappop(heap), 1 << 32)
            if get_rank(pos) != rank:
                continue
            symbols[pos], symbols[next_pos[pos]] = int(self._merged[rank]), tombstone
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for changed_pos in (prev_pos[pos], pos):
                if (rank := get_rank(changed_pos)) is not None:
                    heapq.heappush(heap, rank << 32 | changed_pos)
        return [symbol for symbol in symbols if symbol != tombstone]
