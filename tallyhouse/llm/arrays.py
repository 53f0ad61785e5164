"""NumPy and Arrow helpers for executor-side processing."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Intermediate arrays use about 30 times as much memory as the input text.
_SLICE_BYTES = 2 << 20
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to the slice size, unless the session already sets a limit.

    The JVM and the Python worker each hold several copies of a batch, all of them off-heap.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, _SLICE_BYTES)


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Split a batch at row boundaries into slices of a few megabytes."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    slice_starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes)[:-1] // _SLICE_BYTES)
    )
    for start, end in pairwise([*slice_starts, len(texts)]):
        yield texts[start:end]


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def positions_in_runs(sorted_values: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each sorted value within its run of equal values."""
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate and sort the pairs formed by two parallel arrays of 32-bit indices."""
    packed = sorted_distinct(first.astype(np.int64) << 32 | second)
    return packed >> 32, packed & 0xFFFFFFFF


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and positions."""
    lengths = ends - starts
    range_ids = lengths_to_parent_indices(lengths)
    return (
        range_ids,
        np.arange(len(range_ids))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_ids],
    )


def find_all(keys: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find all matches of ``queries`` in the sorted ``keys``, as (query indices, key indices)."""
    return expand_ranges(
        keys.searchsorted(queries), keys.searchsorted(queries, "right")
    )


def to_list_array(values, lengths) -> pa.ListArray:
    """Split a flat array into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )
