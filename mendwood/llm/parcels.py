"""Pack runs of integers into binary values, so a shuffle moves a few bytes per integer instead of a whole row."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from mendwood.llm.batches import sizes_to_offsets

# Shorter runs do not benefit from compression, and skipping them avoids per-run Python overhead.
MIN_COMPRESSED_RUN = 64


def _transform_long_runs(
    packed: pa.Array, sizes: np.ndarray, convert: Callable[[bytes], bytes]
) -> pa.Array:
    is_long = pa.array(sizes >= MIN_COMPRESSED_RUN)
    converted = pa.array(map(convert, packed.filter(is_long).to_pylist()), packed.type)
    return pc.replace_with_mask(packed, is_long, converted)


def pack_varints(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Encode each run of non-negative integers as one binary value, with 7 data bits and a continuation bit per byte."""
    byte_groups = []
    active_indices = slice(None)
    remaining = values
    n_bytes = np.zeros(len(values), np.uint8)
    while len(remaining):
        has_more = remaining > 0x7F
        byte_groups.append(
            (active_indices, remaining.astype(np.uint8) | has_more.view(np.uint8) << 7)
        )
        n_bytes[active_indices] += 1
        pending = np.flatnonzero(has_more)
        active_indices = pending if len(byte_groups) == 1 else active_indices[pending]
        remaining = remaining[pending] >> 7
    starts = sizes_to_offsets(n_bytes)
    data = np.empty(starts[-1], np.uint8)
    for byte_index, (value_indices, byte_group) in enumerate(byte_groups):
        data[starts[:-1][value_indices] + byte_index] = byte_group
    offsets = pa.array(starts[sizes_to_offsets(sizes)], pa.int32()).buffers()[1]
    packed = pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, offsets, pa.py_buffer(data)]
    )
    return _transform_long_runs(
        packed, sizes, zstandard.ZstdCompressor(level=1).compress
    )


def unpack_varints(packed: pa.Array, sizes: np.ndarray) -> np.ndarray:
    """Decode one or more packed runs into a flat array of integers."""
    decompressed = _transform_long_runs(
        packed.cast(pa.binary()), sizes, zstandard.ZstdDecompressor().decompress
    )
    data = np.frombuffer(
        decompressed.buffers()[2], np.uint8, decompressed.total_values_length
    )
    offsets = np.flatnonzero(np.append(True, data <= 0x7F))[:-1]
    pending = np.flatnonzero(data[offsets] > 0x7F)
    values = (data[offsets] & 0x7F).astype(np.int64)
    offsets = offsets[pending] + 1
    shift = 7
    while len(pending):
        byte_group = data[offsets]
        values[pending] |= (byte_group & 0x7F).astype(np.int64) << shift
        pending = pending[byte_group > 0x7F]
        offsets = offsets[byte_group > 0x7F] + 1
        shift = shift + 7
    return values


def _run_continuation_mask(sizes: np.ndarray) -> np.ndarray:
    """Return a mask of the values that are in the same run as the previous value. Runs must be non-empty."""
    is_continuation = np.ones(sizes.sum(), bool)
    is_continuation[sizes_to_offsets(sizes)[:-1]] = False
    return is_continuation


def pack_sorted(columns: Sequence[np.ndarray], sizes: np.ndarray) -> list[pa.Array]:
    """Pack rows sorted within each run, delta-encoding a value when all earlier columns match the previous row."""
    packed_columns = []
    same_prefix = _run_continuation_mask(sizes)
    for column in columns:
        deltas = np.diff(column, prepend=0)
        packed_columns.append(
            pack_varints(np.where(same_prefix, deltas, column), sizes)
        )
        same_prefix &= deltas == 0
    return packed_columns


def unpack_sorted(
    packed_columns: Sequence[pa.Array], sizes: np.ndarray
) -> list[np.ndarray]:
    """Decode the columns encoded by `pack_sorted`."""
    columns = []
    same_prefix = _run_continuation_mask(sizes)
    for packed in packed_columns:
        deltas = unpack_varints(packed, sizes)
        totals = np.cumsum(deltas)
        restarts = np.flatnonzero(~same_prefix)
        columns.append(
            totals
            - np.repeat(
                totals[restarts] - deltas[restarts],
                np.diff(restarts, append=len(deltas)),
            )
        )
        same_prefix &= deltas == 0
    return columns
