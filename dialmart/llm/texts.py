"""Helpers for processing whole texts as NumPy and Arrow arrays in blocks of bounded size.

Words are delimited by ASCII whitespace: space and the characters from tab to carriage return.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 20
# UTF-8 never uses this byte, so it can separate and pad texts.
NO_TEXT = 0xFF
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(text: Column | str = "text") -> Column:
    """Convert text to valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batches at 4 MB unless already configured, and return `df` unchanged.

    With Spark's 64 MB default, every running task holds several times that much off-heap memory.
    """
    conf = df.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(_ARROW_BATCH_BYTES_CONF, 4 * BLOCK_BYTES)
    return df


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string maps to `fold`. False for a null id."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], result_type: str, text: Column | str = "text"
) -> Column:
    """Apply `func` to blocks of whole texts as an Arrow UDF, returning one value per text."""

    def apply_in_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[block]) for block in blocks(texts)])

    return F.arrow_udf(apply_in_blocks, result_type)(sanitize_text(text))


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Return slices of whole texts, each holding at most `block_bytes` bytes plus one text."""
    _, offsets = flatten_bytes(texts)
    split_points = np.flatnonzero(np.diff(offsets[:-1] // block_bytes)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(texts)])
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, from 0 to the total length."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data.ravel())]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words and the index of each word's source text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    text_idx = pc.list_parent_indices(word_lists).to_numpy()
    non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        (words, text_idx)
        if non_empty.all()
        else (words.filter(non_empty), text_idx[non_empty])
    )


def byte_ngrams(data: np.ndarray, length: int) -> np.ndarray:
    """Return every n-gram of `length` bytes (at most 8) as a little-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(max(len(data) - length + 1, 0), "<u8", padded, strides=(1,))
    return windows & np.uint64((1 << 8 * length) - 1)
