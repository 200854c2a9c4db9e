"""Arrow batch sizing and array utilities for Spark tasks."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from mendwood.workspace import ship_package

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Buffers grow by doubling and a batch includes the row that crosses the limit, so leave headroom below 8 MB.
TEXT_BATCH_BYTES = 7 << 20

# The shifts and multipliers of the SplitMix64 finalizer.
_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))
_LAST_SHIFT = 31


def prepare_text_tasks(spark: SparkSession) -> None:
    """Ship the package to executors and cap Arrow batches at `TEXT_BATCH_BYTES` unless a limit is already set.

    By default, Spark puts all texts from a file split into one batch, and the executor holds several off-heap copies
    of it.
    """
    ship_package(spark)
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, TEXT_BATCH_BYTES)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    for shift, multiplier in _MIX_STEPS:
        values = values ^ (values >> np.uint64(shift))
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(_LAST_SHIFT))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and each value that differs from the previous one."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def find_sorted_indices(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in an ascending array, or -1 if not found."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == targets, indices, -1)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield balanced, contiguous row slices, each totalling at most `max_size` excluding its last row."""
    offsets = sizes_to_offsets(sizes)
    total_size = max(int(offsets[-1]), 1)
    slice_ids = offsets[:-1] * -(-total_size // max_size) // total_size
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(slice_ids)).tolist(), len(sizes)]
    ):
        yield slice(start, end)


def slice_text_batch(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Slice a text batch by byte size to bound task memory, regardless of Spark's batch size."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy() + 1, max_bytes)


def build_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flattened values and list sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), pa.array(values)
    )
