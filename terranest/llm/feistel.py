"""A keyed permutation of ``0 .. size - 1`` that any task can evaluate without a lookup table."""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from terranest.llm.words import mix64

_NUM_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A Feistel network over the smallest even bit width that covers ``size`` values.

    Uses cycle walking: an out-of-range output is fed through the network again until it is in range.
    This always terminates, and needs few iterations because over a quarter of all values are in range.
    """

    size: int
    key: str

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Map indices to their permuted positions."""
        return self._walk(indices, self._network(self._step_keys()))

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Map permuted positions back to their original indices."""
        return self._walk(positions, self._network(self._step_keys()[::-1]))

    def _step_keys(self) -> np.ndarray:
        return np.frombuffer(
            hashlib.blake2b(self.key.encode(), digest_size=8 * _NUM_ROUNDS).digest(),
            "<u8",
        )

    def _network(self, round_keys: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        half_bits = max(((self.size - 1).bit_length() + 1) // 2, 1)
        mask = (1 << half_bits) - 1

        def apply_rounds(values: np.ndarray) -> np.ndarray:
            left, right = values >> half_bits, values & mask
            for round_key in round_keys:
                left, right = right, left ^ (mix64(right ^ round_key) & mask)
            return right << half_bits | left

        return apply_rounds

    def _walk(
        self, values: np.ndarray, network: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only the numbers below {self.size} are permuted")
        values = network(values)
        while (out_of_range := values >= self.size).any():
            values[out_of_range] = network(values[out_of_range])
        return values.astype(np.int64)
