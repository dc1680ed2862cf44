"""NumPy and Arrow helpers for run-length encoding and ragged arrays."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Fibonacci hashing multiplier (2^64 / golden ratio), which mixes all bits into the high bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length)."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def encode(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode values into (indices, distinct values in order of first appearance)."""
    encoded = (
        values if isinstance(values, pa.Array) else pa.array(values)
    ).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Assign a dense integer ID to each distinct (left, right) pair of non-negative codes."""
    return encode(left * (right.max(initial=0) + 1) + right)[0]


def to_numpy_mask(values: pa.Array) -> np.ndarray:
    """Convert an Arrow boolean array to a NumPy mask."""
    return values.to_numpy(zero_copy_only=False)


def find_positions(values: pa.Array, targets: pa.Array) -> np.ndarray:
    """Return the index of each target in `values`, or -1 if it is absent.

    `targets` must be distinct. Only `targets` is hashed, so it should be the smaller array.
    """
    target_idx = pc.index_in(values, targets)
    positions = np.full(len(targets), -1)
    positions[target_idx.drop_null().to_numpy()] = np.flatnonzero(
        to_numpy_mask(target_idx.is_valid())
    )
    return positions


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by a numeric column so that no group spans two batches."""
    pending = []
    for batch in filter(len, batches):
        last_group_start = runs(batch[column].to_numpy())[0][-1]
        if last_group_start:
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)
