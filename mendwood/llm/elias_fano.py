"""Elias-Fano encoding of sorted integers, with vectorized lookups directly on the encoded buffer.

n values below U take about 2 + log2(U / n) bits each. The low bits of each value are packed contiguously. The high
bits are unary-coded: value i sets bit i + high(i), so zeros delimit the buckets of values with equal high bits.
"""

from functools import cached_property

import numpy as np

HEADER_BYTES = 16
WORD_BYTES = 8
MAX_LOW_BITS = 56
# Lookup table: for each byte value, the positions of its set bits in order, followed by its unset bits.
_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_NTH_SET_BIT = np.argsort(1 - _BYTE_BITS, axis=1, kind="stable").astype(np.uint8)


def encode(values: np.ndarray) -> bytes:
    """Encode a non-decreasing sequence of non-negative integers."""
    values = values.astype("<i8")
    max_value = int(values[-1]) if len(values) else 0
    n_low = min(
        max((max_value // max(len(values), 1)).bit_length() - 1, 0), MAX_LOW_BITS
    )
    low_bits = np.unpackbits(
        values.view(np.uint8).reshape(-1, WORD_BYTES),
        axis=1,
        count=n_low,
        bitorder="little",
    )
    high_bits = np.zeros(len(values) + (max_value >> n_low) + 1, bool)
    high_bits[(values >> n_low) + np.arange(len(values))] = True
    header = np.array([len(values), n_low], "<i8")
    low_bits, high_bits = (
        np.packbits(bits, bitorder="little") for bits in (low_bits, high_bits)
    )
    return b"".join([header, low_bits, bytes(WORD_BYTES), high_bits])


class _SelectIndex:
    """Finds the n-th set bit of a bit vector using cumulative per-byte popcounts."""

    def __init__(self, bits: np.ndarray):
        self._bits = bits
        self._before = np.zeros(len(bits) + 1, np.int64)
        np.cumsum(np.bitwise_count(bits), out=self._before[1:])
        self.n_set = int(self._before[-1])

    def __call__(self, ranks: np.ndarray) -> np.ndarray:
        byte_indices = np.searchsorted(self._before, ranks, side="right") - 1
        return (
            8 * byte_indices
            + _NTH_SET_BIT[self._bits[byte_indices], ranks - self._before[byte_indices]]
        )


class EliasFano:
    """A view of an encoded sequence. Values are decoded on demand, so the buffer can be a memory-mapped file."""

    def __init__(self, buffer):
        data = np.frombuffer(buffer, np.uint8)
        self._size, self._n_low = data[:HEADER_BYTES].view("<i8").tolist()
        n_low_bytes = -(-self._size * self._n_low // 8)
        self._low_words = np.ndarray(
            n_low_bytes + 1, "<i8", data, HEADER_BYTES, strides=(1,)
        )
        self._high = data[HEADER_BYTES + n_low_bytes + WORD_BYTES :]

    def __len__(self) -> int:
        return self._size

    @cached_property
    def _ones(self) -> _SelectIndex:
        return _SelectIndex(self._high)

    @cached_property
    def _zeros(self) -> _SelectIndex:
        return _SelectIndex(~self._high)

    def _low(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._n_low
        return self._low_words[bit_offsets >> 3] >> (bit_offsets & 7) & (
            (1 << self._n_low) - 1
        )

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (self._ones(indices) - indices) << self._n_low | self._low(indices)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target (the length if none) and whether it is an exact match."""
        last_bucket = self._zeros.n_set - 1
        bucket = targets >> self._n_low
        low_bits = targets & ((1 << self._n_low) - 1)
        low_bits[bucket > last_bucket] = 1 << self._n_low
        bucket = np.minimum(bucket, last_bucket)
        start = np.where(
            bucket > 0, self._zeros(np.maximum(bucket - 1, 0)) - bucket + 1, 0
        )
        end = self._zeros(bucket) - bucket
        is_equal = np.zeros(len(targets), bool)
        active = np.flatnonzero(start < end)
        while len(active):
            mid = (start[active] + end[active]) >> 1
            diff = self._low(mid) - low_bits[active]
            is_below = diff < 0
            start[active[is_below]] = mid[is_below] + 1
            end[active[~is_below]] = mid[~is_below]
            is_equal[active[diff == 0]] = True
            active = active[start[active] < end[active]]
        return start, is_equal
