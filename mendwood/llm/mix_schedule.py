"""Data mix scheduling: allocate tokens to sources and assign source blocks to the slots of each shard.

The schedule is deterministic given the seed, so any task can compute any shard independently and retries produce
the same result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from mendwood.llm.batches import sizes_to_offsets, mix_hash64

FEISTEL_ROUNDS = 6


def allocate_capped_shares(
    weights: Sequence[float], caps: Sequence[float], total: float
) -> np.ndarray:
    """Allocate `total` in proportion to `weights`, redistributing the excess until no share exceeds its cap."""
    weights = np.asarray(weights, float)
    caps = np.asarray(caps, float)
    shares = np.zeros(len(weights))
    is_active = weights > 0
    while is_active.any():
        shares[is_active] = (
            (total - shares[~is_active].sum())
            * weights[is_active]
            / weights[is_active].sum()
        )
        exceeds_cap = shares > caps
        if not exceeds_cap.any():
            break
        shares[exceeds_cap] = caps[exceeds_cap]
        is_active &= ~exceeds_cap
    return shares


def permute_indices(
    indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through the pseudorandom permutation of `range(size)` determined by its key.

    Uses a Feistel network over the next power of four, with cycle walking until the result is in range.
    """
    half_bits = np.maximum(np.ceil(np.log2(sizes) / 2), 1).astype(np.uint64)
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = values[pending] >> bits
        right = values[pending] & mask
        for _ in range(FEISTEL_ROUNDS):
            key = mix_hash64(key + np.uint64(1))
            left, right = right, left ^ (mix_hash64(right ^ key) & mask)
        values[pending] = (left << bits) | right
        pending = pending[values[pending].astype(np.int64) >= sizes[pending]]
    return values.astype(np.int64)


def _bounded_multinomial(
    rng: np.random.Generator, n_draws: int, available: np.ndarray
) -> np.ndarray:
    """Sample multinomial counts in proportion to `available`, resampling draws that exceed a source's capacity."""
    counts = np.zeros_like(available)
    while n_missing := n_draws - counts.sum():
        remaining = available - counts
        counts += np.minimum(
            rng.multinomial(n_missing, remaining / remaining.sum()), remaining
        )
    return counts


@dataclass(frozen=True)
class MixSchedule:
    """Assignment of source blocks to shard slots.

    `sizes` holds the available tokens and `quotas` the tokens to sample, both indexed by source number. Each epoch
    reads a source's full blocks in its own shuffled order, followed by the final partial block.
    """

    sizes: np.ndarray
    quotas: np.ndarray
    block_length: int
    shard_blocks: int
    seed: int

    @property
    def n_draws(self) -> np.ndarray:
        """Number of blocks sampled from each source."""
        full_epochs, remainder = np.divmod(self.quotas, np.maximum(self.sizes, 1))
        return full_epochs * -(-self.sizes // self.block_length) - (
            -remainder // self.block_length
        )

    @property
    def n_shards(self) -> int:
        return -(-int(self.n_draws.sum()) // self.shard_blocks)

    def source_counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-source block counts for all preceding shards combined and for this shard.

        Bisects the shard range down to a single shard, drawing multinomial counts for the lower half at each step.
        """
        counts = self.n_draws
        preceding_counts = np.zeros_like(counts)
        low = 0
        high = self.n_shards
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            lower_counts = _bounded_multinomial(
                rng, (middle - low) * self.shard_blocks, counts
            )
            if shard < middle:
                counts, high = lower_counts, middle
            else:
                preceding_counts = preceding_counts + lower_counts
                counts = counts - lower_counts
                low = middle
        return preceding_counts, counts

    def slots(self, shard: int) -> dict[str, np.ndarray]:
        """Return a shard's slots as column arrays. The `length` of a source's last draw is truncated to its quota."""
        preceding_counts, counts = self.source_counts(shard)
        source = np.repeat(np.arange(len(counts)), counts)
        draw_index = (
            preceding_counts[source]
            + np.arange(len(source))
            - sizes_to_offsets(counts)[source]
        )
        size = self.sizes[source]
        epoch, block = np.divmod(draw_index, -(-size // self.block_length))
        remaining_tokens = (
            np.minimum(size, self.quotas[source] - epoch * size)
            - block * self.block_length
        )
        n_full_blocks = size // self.block_length
        is_full = block < n_full_blocks
        keys = mix_hash64(
            mix_hash64(source.astype(np.uint64) + np.uint64(self.seed << 32))
            + epoch.astype(np.uint64)
        )
        block[is_full] = permute_indices(
            block[is_full], n_full_blocks[is_full], keys[is_full]
        )
        return {
            "shard": np.full(len(source), shard),
            "slot": np.random.default_rng([self.seed, shard, shard + 1]).permutation(
                len(source)
            ),
            "source_no": source,
            "epoch": epoch,
            "block": block,
            "length": np.minimum(remaining_tokens, self.block_length),
        }
