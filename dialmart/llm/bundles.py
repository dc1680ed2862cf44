"""Pack many small values into a few rows for shuffling, since Spark's overhead is mostly per row.

The `lane` column is the shuffle key: values that must be processed together share a lane. A bundle
is a row holding one task's values for one lane, with NumPy values packed as binary and Arrow values
as a list.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from dialmart.llm.arrays import runs
from dialmart.llm.texts import binary_array, flatten_bytes

Batches = Iterator[pa.RecordBatch]


def chunk_by_weight(
    items: Iterable, target_weight: int, weight_fn: Callable = len
) -> Iterator[list]:
    """Yield chunks of consecutive items, ending each once its weight reaches `target_weight`."""
    chunk, chunk_weight = [], 0
    for item in items:
        chunk.append(item)
        chunk_weight += weight_fn(item)
        if chunk_weight >= target_weight:
            yield chunk
            chunk, chunk_weight = [], 0
    if chunk:
        yield chunk


def pack_by_lane(lane: np.ndarray, **columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    """Pack the columns into one row per distinct `lane`, preserving order within each lane."""
    order = np.argsort(
        lane.astype(np.min_scalar_type(lane.max(initial=0))), kind="stable"
    )
    starts, _ = runs(lane[order])
    offsets = np.append(starts, len(lane))
    packed = {
        name: pack(
            values[order] if isinstance(values, np.ndarray) else values.take(order),
            offsets,
        )
        for name, values in columns.items()
    }
    return pa.record_batch({"lane": lane[order[starts]].astype(np.int64)} | packed)


def pack(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Pack each slice between consecutive offsets into one list (Arrow) or binary value (NumPy)."""
    if isinstance(values, pa.Array):
        return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    return binary_array(values.ravel().view(np.uint8), offsets * row_bytes)


def unpack_numbers(packed: pa.Array, dtype: type) -> np.ndarray:
    """Unpack a packed binary column into a flat NumPy array of `dtype`."""
    return flatten_bytes(packed)[0].view(dtype)


def apply_by_lane(
    df: DataFrame,
    func: Callable[[Iterator[Batches]], Batches],
    schema: str,
    *order_by: Column
) -> DataFrame:
    """Repartition by `lane` and apply `func` to each partition.

    `func` receives an iterator of lanes, each an iterator of batches sorted by `order_by`.
    """

    def process_partition(batches: Batches) -> Batches:
        chunks = (
            batch.slice(start, size)
            for batch in batches
            for start, size in zip(*runs(batch["lane"].to_numpy()))
        )
        return func(
            group
            for _, group in groupby(chunks, lambda chunk: chunk["lane"][0].as_py())
        )

    sorted_df = df.repartition("lane").sortWithinPartitions("lane", *order_by)
    return sorted_df.mapInArrow(process_partition, schema)
