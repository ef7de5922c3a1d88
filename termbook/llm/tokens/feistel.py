"""A keyed permutation of any integer range without a lookup table, using a Feistel network with cycle-walking."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from termbook.llm.support.arrays import mix64

ROUNDS = 8


@dataclass(frozen=True)
class Permutation:
    """A pseudorandom permutation of ``range(size)``. Suitable for shuffling, but not cryptographically secure.

    The network's domain size is the smallest power of four that covers the range. Cycle-walking reapplies
    the network to out-of-range results until they are in range, which takes fewer than four passes on average.
    """

    size: int
    key: str

    def forward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(
            indices, lambda values: self._network(values, self._round_keys())
        )

    def backward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(
            indices, lambda values: self._network(values, self._round_keys()[::-1])
        )

    def _round_keys(self) -> np.ndarray:
        return np.frombuffer(
            hashlib.shake_256(self.key.encode()).digest(8 * ROUNDS), "<u8"
        )

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        left = values >> half_bits
        right = values & ((1 << half_bits) - 1)
        for round_key in round_keys:
            left, right = right, left ^ (mix64(right ^ round_key) >> (64 - half_bits))
        return right << half_bits | left

    def _walk(
        self, indices: np.ndarray, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only numbers from 0 to {self.size - 1} are permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = permute(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)
