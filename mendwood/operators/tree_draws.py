"""Seeded random sampling for tree training.

The generators reproduce MLlib's random sequences, so a given seed produces the same trees as in MLlib.
"""

import math
from collections.abc import Iterator, Sequence
from functools import cache, lru_cache
from itertools import accumulate, chain, groupby, islice, repeat

import numpy as np

NODES_PER_DRAW = 8192

_MASK_32 = 0xFFFFFFFF
_MASK_64 = (1 << 64) - 1
_LCG_MULTIPLIER = 0x5DEECE66D

_WELL_STATE_BITS = 19937
_WELL_HISTORY_WORDS = 623
# Must be a multiple of both 70 and 8, and greater than `_WELL_STATE_BITS`.
_WELL_CHUNK_STEPS = 20160
_SEQUENTIAL_CHUNKS = 16
_CHUNKS_PER_BATCH = 128


def _to_signed_int32(word: int) -> int:
    return word - (word >> 31 << 32)


def _child_seeds(seed: int, offset: int, count: int) -> list[int]:
    """Return `count` values of `java.util.Random(seed).nextLong`, skipping the first `offset`."""
    jump_multiplier = pow(_LCG_MULTIPLIER, 2 * offset, (_LCG_MULTIPLIER - 1) << 48)
    state = (seed ^ _LCG_MULTIPLIER) * jump_multiplier + 11 * (
        (jump_multiplier - 1) // (_LCG_MULTIPLIER - 1)
    )
    seeds = []
    for _ in range(count):
        high = (state * _LCG_MULTIPLIER + 11) % (1 << 48)
        state = (high * _LCG_MULTIPLIER + 11) % (1 << 48)
        seeds.append((high >> 16 << 32) + _to_signed_int32(state >> 16))
    return seeds


def _xorshift_states(seeds: Sequence[int]) -> np.ndarray:
    """Build an initial xorshift state for each seed from two MurmurHash3 hashes of its bytes."""
    words = np.array([seed & _MASK_64 for seed in seeds], ">u8").view("<u4").reshape(
        -1, 2
    ).T * np.uint32(0xCC9E2D51)
    words = (words << 15 | words >> 17) * np.uint32(0x1B873593)

    def murmur3_hash(digest: np.ndarray) -> np.ndarray:
        for word in words:
            digest = digest ^ word
            digest = (digest << 13 | digest >> 19) * np.uint32(5) + np.uint32(
                0xE6546B64
            )
        digest ^= np.uint32(8)
        digest = (digest ^ digest >> 16) * np.uint32(0x85EBCA6B)
        digest = (digest ^ digest >> 13) * np.uint32(0xC2B2AE35)
        return digest ^ digest >> 16

    low = murmur3_hash(np.full(len(seeds), 0x3C074A61, np.uint32))
    return murmur3_hash(low).astype(np.uint64) << 32 | low


def _xorshift[State: (int, np.ndarray)](state: State) -> State:
    state = state ^ state << 21 & _MASK_64
    state ^= state >> 35
    return state ^ state << 4 & _MASK_64


def _xorshift_uniforms(state: int | np.ndarray) -> Iterator[float | np.ndarray]:
    """Yield uniform values in [0, 1) from a single xorshift state, or vectorized over an array of states."""
    while True:
        high = _xorshift(state)
        state = _xorshift(high)
        yield ((high & 0x3FFFFFF) << 27 | state & 0x7FFFFFF) * 2.0**-53


def row_sample_mask(seed: int, partition_id: int, fraction: float) -> Iterator[bool]:
    """Yield a Bernoulli mask that selects the `fraction` of a partition's rows used to fit bin edges."""
    if fraction >= 1:
        yield from repeat(True)
    sample_seed = _to_signed_int32(
        _xorshift(int(_xorshift_states([seed])[0])) & _MASK_32
    )
    for uniform in _xorshift_uniforms(
        int(_xorshift_states(_child_seeds(sample_seed, partition_id, 1))[0])
    ):
        if fraction > 0.4:
            yield uniform <= fraction
        else:
            yield from repeat(
                False, int(math.log(max(uniform, 5e-11)) / math.log1p(-fraction))
            )
            yield True


@lru_cache(128)
def slot_subsets(seed: int, draw_no: int, n_slots: int, n_tried: int) -> np.ndarray:
    """Return a reservoir sample of `n_tried` feature slots for each of `NODES_PER_DRAW` nodes."""
    uniforms = _xorshift_uniforms(
        _xorshift_states(_child_seeds(seed, draw_no * NODES_PER_DRAW, NODES_PER_DRAW))
    )
    subsets = np.tile(
        np.arange(n_tried, dtype=np.min_scalar_type(n_slots)), (NODES_PER_DRAW, 1)
    )
    for slot, uniform in zip(range(n_tried, n_slots), uniforms):
        positions = uniform * (slot + 1)
        nodes = np.flatnonzero(positions < n_tried)
        subsets[nodes, positions[nodes].astype(np.intp)] = slot
    return subsets


def tree_queue_order(trees: Sequence[int]) -> list[int]:
    """Sort tree numbers into the hash order in which the trees enqueue their new nodes for `slot_subsets`."""

    def sort_by_hash(members: Sequence[int], shift: int) -> list[int]:
        def hash_bucket(tree: int) -> int:
            hashed = (tree + ~(tree << 9)) & _MASK_32
            hashed = (hashed ^ hashed >> 14) * 17 & _MASK_32
            return (hashed ^ hashed >> 10) >> shift & 31

        groups = [
            list(group)
            for _, group in groupby(sorted(members, key=hash_bucket), hash_bucket)
        ]
        singletons = [group[0] for group in groups if len(group) == 1]
        return singletons + [
            tree
            for group in groups
            if len(group) > 1
            for tree in sort_by_hash(group, shift + 5)
        ]

    return (
        sort_by_hash(trees, 0)
        if len(trees) > 4
        else sorted(trees, key=lambda tree: (tree % 16, tree))
    )


def _generate_well_chunk(
    word: np.ndarray, history: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Advance WELL19937 by `_WELL_CHUNK_STEPS` steps from a single state, or from one state per column.

    Returns `(words, pool)`. The state after n steps is `words[n]` together with `pool[n : n + _WELL_HISTORY_WORDS]`.
    """
    left_shift, right_shift, multiplier = (
        np.full(word.shape, constant, np.uint32) for constant in (9, 21, 0x2000001)
    )

    def scan_recurrence(terms: np.ndarray) -> Iterator[int | np.ndarray]:
        if word.shape:
            return accumulate(
                terms,
                lambda acc, term: acc << left_shift
                ^ (acc >> right_shift) * multiplier
                ^ term,
            )
        return accumulate(
            terms.tolist(),
            lambda acc, term: (acc << 9 ^ (acc >> 21) * 0x2000001) & _MASK_32 ^ term,
        )

    words, pool = (
        np.empty((_WELL_CHUNK_STEPS + extra, *word.shape), np.uint32)
        for extra in (1, _WELL_HISTORY_WORDS)
    )
    words[0], pool[:_WELL_HISTORY_WORDS] = word, history
    # All terms but one have a lag of at least 70 steps, so they can be vectorized 70 steps at a time.
    for step in range(0, _WELL_CHUNK_STEPS, 70):
        history = pool[step : step + _WELL_HISTORY_WORDS]
        z2 = history[444:514] >> 9 ^ history[174:244] ^ history[174:244] >> 1
        partial_words = (
            history[:70] & 0x80000000 ^ history[1:71] & 0x7FFFFFFF ^ z2 << 21 ^ z2 >> 21
        )
        carry = np.concatenate([words[step : step + 1], partial_words[:-1]])
        z1 = np.array(
            list(
                scan_recurrence(
                    carry ^ carry << 25 ^ history[-70:] ^ history[-70:] >> 27
                )
            ),
            np.uint32,
        )
        words[step + 1 : step + 71] = partial_words ^ z1 << 9 ^ z1 >> 21
        pool[step + _WELL_HISTORY_WORDS : step + _WELL_HISTORY_WORDS + 70] = z1 ^ z2
    return words, pool


@cache
def _well_polynomial_multiples() -> dict[int, int]:
    """Find the generator's characteristic polynomial by Berlekamp-Massey and return its multiples keyed by top byte."""
    words, pool = _generate_well_chunk(np.uint32(1), np.arange(_WELL_HISTORY_WORDS))
    bits = (
        np.append(
            words[:-1], _generate_well_chunk(words[-1], pool[-_WELL_HISTORY_WORDS:])[0]
        )
        & 1
    )
    polynomial, prev_polynomial, last_change_step, degree, window = 1, 1, -1, 0, 0
    for step, bit in enumerate(bits[::-1].tolist()):
        window = window << 1 | bit
        if (polynomial & window).bit_count() & 1:
            correction = prev_polynomial << step - last_change_step
            if 2 * degree <= step:
                prev_polynomial = polynomial
                last_change_step = step
                degree = step + 1 - degree
            polynomial ^= correction
    multiples = [0]
    for shift in range(8):
        multiples += [multiple ^ polynomial << shift for multiple in multiples]
    return {multiple >> _WELL_STATE_BITS: multiple for multiple in multiples}


@cache
def _well_jump_polynomial(n_stretches: int) -> int:
    """Return the jump-ahead polynomial for `n_stretches` chunks. Bit i selects the state after i steps to XOR in."""
    if not n_stretches:
        return 1
    polynomial = _well_jump_polynomial(n_stretches - 1)
    multiples = _well_polynomial_multiples()
    for _ in range(_WELL_CHUNK_STEPS // 8):
        polynomial = polynomial << 8 ^ multiples[polynomial >> _WELL_STATE_BITS - 8]
    return polynomial


def _well_chunk_start_states(
    words: np.ndarray, pool: np.ndarray, n_chunks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start states of the `n_chunks` chunks that follow the given chunk, one per column."""
    n_bytes = _WELL_STATE_BITS // 8 + 1
    jump_bytes = np.array(
        [
            bytearray(_well_jump_polynomial(i + 1).to_bytes(n_bytes, "little"))
            for i in range(n_chunks)
        ]
    )
    jump_bits = np.unpackbits(jump_bytes, axis=1, bitorder="little")
    xor_table = np.zeros((1, 8 * n_bytes + _WELL_HISTORY_WORDS), np.uint32)
    for shift in range(8):
        xor_table = np.concatenate(
            [xor_table, xor_table ^ pool[shift : shift + xor_table.shape[1]]]
        )
    histories = np.zeros((n_chunks, _WELL_HISTORY_WORDS), np.uint32)
    for byte_idx, byte_values in enumerate(jump_bytes.T):
        histories ^= xor_table[
            byte_values, 8 * byte_idx : 8 * byte_idx + _WELL_HISTORY_WORDS
        ]
    return np.bitwise_xor.reduce(jump_bits * words[: 8 * n_bytes], axis=1), histories.T


def _well_words(seed: int) -> Iterator[np.ndarray]:
    """Yield arrays of WELL19937 words. The first chunks are generated sequentially, the rest in vectorized batches."""
    initial_state = [seed >> 32 & _MASK_32, seed & _MASK_32]
    for i in range(2, _WELL_HISTORY_WORDS + 1):
        lagged_word = _to_signed_int32(initial_state[-2])
        initial_state.append(
            (1812433253 * (lagged_word ^ lagged_word >> 30) + i) & _MASK_32
        )
    words = np.array(initial_state[:1], np.uint32)
    pool = np.array(initial_state[:0:-1], np.uint32)
    for _ in range(_SEQUENTIAL_CHUNKS):
        words, pool = _generate_well_chunk(words[-1], pool[-_WELL_HISTORY_WORDS:])
        yield words[1:]
    while True:
        words, pool = _generate_well_chunk(
            *_well_chunk_start_states(words, pool, _CHUNKS_PER_BATCH)
        )
        for chunk_group in np.hsplit(words[1:], 16):
            yield chunk_group.T.ravel()
        words = words[:, -1].copy()
        pool = pool[:, -1].copy()


def _well_uniforms(seed: int) -> Iterator[np.ndarray]:
    """Yield arrays of uniform values in [0, 1) from WELL19937c."""
    for words in _well_words(seed):
        tempered = words ^ words << 7 & 0xE46E1700
        tempered ^= tempered << 15 & 0x9B868000
        yield (tempered[::2] >> 6) * 2.0**-26 + (tempered[1::2] >> 6) * 2.0**-52


def _poisson_counts(uniform_batches: Iterator[np.ndarray]) -> Iterator[bytes]:
    """Yield batches of Poisson(1) samples. Each counts the uniforms before the one that takes the product below 1/e."""
    threshold, remainder = math.exp(-1), np.empty(0)
    for batch in uniform_batches:
        # A value below the threshold always ends a sample, so the segments between such values are independent.
        uniforms = np.concatenate([[0.0], remainder, batch, [0.0]])
        is_end = uniforms < threshold
        positions = np.flatnonzero(is_end[:-1] & ~is_end[1:]) + 1
        products = uniforms[positions]
        while len(active := np.flatnonzero(~is_end[positions + 1])):
            positions = positions[active] + 1
            products = products[active] * uniforms[positions]
            finished = np.flatnonzero(products < threshold)
            is_end[positions[finished]], products[finished] = True, 1.0
        end_positions = np.flatnonzero(is_end[:-1])
        remainder = uniforms[end_positions[-1] + 1 : -1]
        yield (np.diff(end_positions) - 1).astype(np.uint8).tobytes()


def bootstrap_counts(seed: int, partition_id: int) -> Iterator[int]:
    """Return a partition's Poisson(1) bootstrap counts, one per row and tree in row-major order."""
    return chain.from_iterable(_poisson_counts(_well_uniforms(seed + partition_id + 1)))


def take(samples: Iterator, count: int, dtype: type) -> np.ndarray:
    """Return the next `count` values from `samples` as an array."""
    return np.fromiter(islice(samples, count), dtype, count)
