"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized across groups.

Suffixes are bucketed by their first eight-byte digit, then refined to a shallow depth with multikey
quicksort. Remaining ties share a long prefix and are sorted with blind tries, which inspect only the
bits where suffixes differ. Groups that exceed the trie capacity continue with quicksort until they fit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from termbook.llm.support.arrays import is_run_start, find_runs

DIGIT_BYTES = 8
SHALLOW_DIGITS = 3
TRIE_CAPACITY = 32


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array, as indices into ``starts``, and its longest common prefix (LCP) array.

    Suffixes are compared on their first ``depth`` bytes, zero-padded past the end of ``data``. The sort is
    stable. Each LCP value is relative to the preceding suffix, and the first is 0.
    """
    keys = _build_sort_keys(data, starts, depth)
    ranks = _multikey_quicksort(keys.view(">u8"))
    tied = np.flatnonzero(np.bincount(ranks, minlength=1)[ranks] > 1)
    tied = tied[np.argsort(ranks[tied])]
    ranks[tied] += _BlindTries(keys[tied], *find_runs(ranks[tied])).ranks()

    order = np.empty_like(ranks)
    order[ranks] = np.arange(len(ranks))
    keys = keys[order]
    lcp = np.zeros(len(order), np.int32)
    lcp[1:] = np.minimum((keys[1:] != keys[:-1]).argmax(axis=1), depth)
    return order, lcp


def _build_sort_keys(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Build a fixed-width byte key per suffix, with the row index as the last digit to make keys unique."""
    width = -(-depth // DIGIT_BYTES) * DIGIT_BYTES + DIGIT_BYTES
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    keys = np.lib.stride_tricks.sliding_window_view(padded, width)[starts]
    keys[:, depth:] = 0
    keys.view(">u8")[:, -1] = np.arange(len(keys))
    return keys


def _multikey_quicksort(digits: np.ndarray) -> np.ndarray:
    """Return each row's rank. Rows in a small group with a long common prefix share the group's first rank.

    Each iteration partitions all active groups three ways around a pivot digit. The partition equal to the
    pivot advances to the next digit.
    """
    first_digits = digits[:, 0].astype(np.uint64)
    initial_order = np.argsort(first_digits)
    is_group_start = is_run_start(first_digits[initial_order])
    # Each group uses its last row as the pivot, so permute the rows to randomize pivot selection.
    permutation = np.random.default_rng(0).permutation(len(digits))
    rows = initial_order[permutation]
    group = (np.cumsum(is_group_start) - 1)[permutation]
    group_start = np.flatnonzero(is_group_start)
    size = np.diff(group_start, append=len(digits))
    depth = np.ones(len(group_start), np.int64)

    ranks = np.empty(len(digits), np.int64)
    while len(rows):
        is_active_group = size > np.where(depth < SHALLOW_DIGITS, 1, TRIE_CAPACITY)
        is_active_row = is_active_group[group]
        ranks[rows[~is_active_row]] = group_start[group[~is_active_row]]
        rows = rows[is_active_row]
        group = (np.cumsum(is_active_group) - 1)[group[is_active_row]]
        group_start = group_start[is_active_group]
        depth = depth[is_active_group]

        digit = digits[rows, depth[group]].astype(np.uint64)
        pivots = np.empty(len(depth), np.uint64)
        pivots[group] = digit
        pivot = pivots[group]
        group = 3 * group + (digit >= pivot) + (digit > pivot)
        size = np.bincount(group, minlength=3 * len(depth))
        num_less, num_equal = size[0::3], size[1::3]
        group_start = np.column_stack(
            [group_start, group_start + num_less, group_start + num_less + num_equal]
        ).ravel()
        depth = np.column_stack([depth, depth + 1, depth]).ravel()
    return ranks


class _BlindTries:
    """Binary blind tries, one per group of consecutive keys. Each node stores only its branching bit index.

    Inserting key i creates node i, whose children are in slots 2i and 2i + 1. The first key of a group
    creates no node, so its slot stores the root. A negative entry encodes the leaf for key ``~entry``.
    """

    def __init__(
        self, keys: np.ndarray, group_starts: np.ndarray, sizes: np.ndarray
    ) -> None:
        self.keys = keys
        self.root_slots = 2 * np.repeat(group_starts, sizes)
        self.branch_bits = np.zeros(len(keys), np.int64)
        self.slots = np.zeros(2 * len(keys), np.int64)
        self.slots[2 * group_starts] = ~group_starts
        for offset in range(1, sizes.max(initial=0)):
            group_starts = group_starts[sizes > offset]
            sizes = sizes[sizes > offset]
            self._insert(group_starts + offset)

    def ranks(self) -> np.ndarray:
        """Return each key's rank within its group by counting the leaves to the left of its path."""
        key_ids = np.arange(len(self.keys))
        path = list(
            self._descend(key_ids, np.full(len(key_ids), 8 * self.keys.shape[1]))
        )
        leaf_counts = np.zeros(len(self.slots), np.int64)
        for _, slots in path:
            np.add.at(leaf_counts, slots, 1)
        ranks = np.zeros(len(key_ids), np.int64)
        for active, slots in path:
            ranks[active] += (slots & 1) * leaf_counts[slots & ~1]
        return ranks

    def _insert(self, key_ids: np.ndarray) -> None:
        """Insert each key by descending to a leaf, comparing the full keys and branching at the first differing bit."""
        leaf_ids = ~self.slots[
            self._last_slots(key_ids, np.full(len(key_ids), 8 * self.keys.shape[1]))
        ]
        diff_byte = (self.keys[key_ids] != self.keys[leaf_ids]).argmax(axis=1)
        _, bit_length = np.frexp(
            (self.keys[key_ids, diff_byte] ^ self.keys[leaf_ids, diff_byte]).astype(
                np.float32
            )
        )
        diff_bit = self.branch_bits[key_ids] = 8 * diff_byte + 8 - bit_length
        slots = self._last_slots(key_ids, diff_bit)
        side = self._bits(key_ids, diff_bit)
        self.slots[2 * key_ids + side] = ~key_ids
        self.slots[2 * key_ids + 1 - side] = self.slots[slots]
        self.slots[slots] = key_ids

    def _bits(self, key_ids: np.ndarray, bit_indices: np.ndarray) -> np.ndarray:
        return self.keys[key_ids, bit_indices >> 3] >> (7 - (bit_indices & 7)) & 1

    def _descend(
        self, key_ids: np.ndarray, stop_bits: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (indices into ``key_ids``, child slots) per level, following nodes that branch before the stop bit."""
        active = np.arange(len(key_ids))
        slots = self.root_slots[key_ids]
        while len(active):
            nodes = self.slots[slots]
            can_descend = (nodes >= 0) & (self.branch_bits[nodes] < stop_bits[active])
            active = active[can_descend]
            nodes = nodes[can_descend]
            slots = 2 * nodes + self._bits(key_ids[active], self.branch_bits[nodes])
            yield active, slots

    def _last_slots(self, key_ids: np.ndarray, stop_bits: np.ndarray) -> np.ndarray:
        last_slots = self.root_slots[key_ids]
        for active, slots in self._descend(key_ids, stop_bits):
            last_slots[active] = slots
        return last_slots
