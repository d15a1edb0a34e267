"""Assign each source's blocks to output shards as a full shuffle would, without running one.

The root of a binary tree holds every source's block quota. Each node samples a proportional share
for the left half of its shards from the multivariate hypergeometric distribution, and assigns the
remainder to the right half. Sampling is seeded by the node's position, so each shard can traverse
to its leaf independently and stay consistent with all other shards.
"""

import math
from dataclasses import dataclass

import numpy as np

# NumPy's sampler requires a population smaller than this.
MAX_BLOCKS = 10**9


@dataclass(frozen=True)
class SplittingTree:
    """Assigns per-source block `quotas` to shards. Shard sizes differ by at most one block."""

    quotas: tuple[int, ...]
    shards: int
    seed: int = 0

    def share(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return per-source block counts for all earlier shards combined and for this shard."""
        counts = np.array(self.quotas, np.int64)
        offsets = np.zeros_like(counts)
        total = sum(self.quotas)
        low, high = 0, self.shards
        while high - low > 1:
            middle = (low + high) // 2
            left_size = total * middle // self.shards - total * low // self.shards
            rng = np.random.default_rng([self.seed, low, high])
            left_counts = rng.multivariate_hypergeometric(counts, left_size)
            if shard < middle:
                counts, high = left_counts, middle
            else:
                counts = counts - left_counts
                offsets = offsets + left_counts
                low = middle
        return offsets, counts

    def blocks(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the source index and block index of every block assigned to a shard.

        Shards take consecutive slices of the same permutation of each source's blocks, so each
        block is assigned exactly once.
        """
        offsets, counts = self.share(shard)
        block_indices = [
            self._permuted(int(source), np.arange(counts[source]) + offsets[source])
            for source in np.flatnonzero(counts)
        ]
        return np.repeat(np.arange(len(counts)), counts), np.concatenate(
            [counts[:0], *block_indices]
        )

    def _permuted(self, source: int, positions: np.ndarray) -> np.ndarray:
        quota = self.quotas[source]
        stride, shift = np.random.default_rng([self.seed, source]).integers(
            quota, size=2
        )
        while math.gcd(stride, quota) != 1:
            stride += 1
        return (positions * stride + shift) % quota
