"""Pack tokenised documents into training sequences using first-fit decreasing bin packing.

A document is split only if it is longer than a sequence. Chunks are randomly assigned to groups of
a fixed expected size, and each group is packed independently: longest chunk first, each into the
first sequence it fits. A tournament tree over the remaining capacities finds that sequence in
logarithmic time. Random groups match the corpus's length distribution regardless of its order or
skew, so they pack almost as efficiently as the full corpus would.
"""

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialmart.llm.arrays import lengths_to_offsets, concat_ranges
from dialmart.llm.texts import (
    BLOCK_BYTES,
    binary_array,
    blocks,
    limit_arrow_batch_size,
    sanitize_text,
)
from dialmart.llm.tokens import TextEncoder, read_tokenizer

_ID_BYTES = 4
_CHUNK_SCHEMA = "doc_id bigint, copy bigint, start bigint, length bigint, doc_tokens bigint, token_ids binary"


class TournamentTree:
    """Tracks remaining bin capacities. Each internal node stores the maximum in its subtree."""

    def __init__(self, n_bins: int, capacity: int):
        self._capacity = capacity
        self._leaves = 1 << max(n_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._leaves)

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin it fits and return the bin index and the item's offset."""
        remaining, node = self._room, 1
        if size > remaining[node]:
            raise ValueError(f"no bin has room for {size}")
        while node < self._leaves:
            node = 2 * node + (remaining[2 * node] < size)
        placement = node - self._leaves, self._capacity - remaining[node]
        remaining[node] -= size
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return placement


def chunk_documents(
    docs: DataFrame,
    capacity: int = 2048,
    end_id: int = 1,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenise each full text, append `end_id` and split into chunks of at most `capacity` tokens.

    Returns `doc_id`, `copy`, `start`, `length`, `doc_tokens` and `token_ids` (little-endian
    uint32). `copy` counts the earlier rows with the same id in the input partition, and is used
    to spread duplicates of a document across groups.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_file)
    )

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, doc_id_counts = None, Counter()
        for batch in batches:
            encoder = encoder or TextEncoder(broadcast_tokenizer.value)
            for block in blocks(batch["text"], 2 * BLOCK_BYTES):
                doc_ids, copy_indices = batch["doc_id"][block], []
                for doc_id in doc_ids.to_pylist():
                    copy_indices.append(doc_id_counts[doc_id])
                    doc_id_counts[doc_id] += 1

                ids, offsets = encoder.encode(batch["text"][block])
                ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
                n_tokens = np.diff(offsets) + 1
                n_chunks = -(-n_tokens // capacity)
                doc_idx = np.repeat(np.arange(len(n_tokens)), n_chunks)
                start = concat_ranges(np.zeros_like(n_chunks), n_chunks) * capacity
                length = np.minimum(n_tokens[doc_idx] - start, capacity)
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.take(doc_idx),
                        "copy": np.array(copy_indices, np.int64)[doc_idx],
                        "start": start,
                        "length": length,
                        "doc_tokens": n_tokens[doc_idx],
                        "token_ids": binary_array(
                            ids, _ID_BYTES * lengths_to_offsets(length)
                        ),
                    }
                )
        # The Python worker is reused by other jobs, so release the encoder's memory.
        del encoder
        pa.default_memory_pool().release_unused()

    texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    return limit_arrow_batch_size(texts).mapInArrow(chunk_partition, _CHUNK_SCHEMA)


def pack_chunks(
    chunks: DataFrame,
    n_docs: int,
    capacity: int = 2048,
    group_docs: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Add `sequence_id` and `offset` to the output of `chunk_documents` for `n_docs` documents.

    A task holds the chunks of about `group_docs` documents at a time. Full-length chunks fill a
    sequence on their own, so those of a very long document are spread across all groups. Sequence
    ids are unique but not consecutive. All other columns are passed through.
    """
    n_groups = max(math.ceil(n_docs / group_docs), 1)

    def first_fit_decreasing(group: pa.Table) -> pa.Table:
        sort_keys = [group[name].to_numpy() for name in ("lot", "length")]
        order = np.lexsort(sort_keys)[::-1]
        tree = TournamentTree(len(group), capacity)
        placements = np.empty((len(group), 2), np.int64)
        placements[order] = [
            tree.place(length) for length in sort_keys[-1][order].tolist()
        ]
        sequence_ids = placements[:, 0] * n_groups + group["group"][0].as_py()
        packed = group.drop_columns(["lot", "group"]).append_column(
            "sequence_id", [sequence_ids]
        )
        return packed.append_column("offset", [placements[:, 1]])

    chunks = chunks.drop("lot", "group", "sequence_id", "offset")
    chunk_hash = F.xxhash64(F.lit(seed), "doc_id", "copy", "start")
    bucketed = chunks.withColumns(
        {"lot": chunk_hash, "group": F.pmod(chunk_hash, F.lit(n_groups))}
    )
    schema = f"{chunks.schema.toDDL()}, sequence_id bigint, offset bigint"
    return bucketed.groupBy("group").applyInArrow(first_fit_decreasing, schema)


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    end_id: int = 1,
    tokenizer_file: str | None = None,
    group_docs: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Run `chunk_documents` then `pack_chunks`, returning each chunk's token ids and placement.

    Null or empty text yields only `end_id`, and long text is split into as many chunks as needed.
    Duplicate rows and null ids are all packed. Ties in chunk length are broken by seed. Other
    columns are ignored. Empty input returns an empty DataFrame.
    """
    chunks = chunk_documents(docs, capacity, end_id, tokenizer_file)
    return pack_chunks(chunks, docs.count(), capacity, group_docs, seed)


def assemble_sequences(
    packed: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return `n_tokens`, `piece_offsets` (for the attention mask) and `token_ids` per sequence.

    Token ids are padded to `capacity` unless the token count is already a power of two.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "token_ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks.alias("pieces")
    )
    ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
    )
    padded = F.rpad(
        ids, _ID_BYTES * capacity, F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("piece_offsets"),
        F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded).alias("token_ids"),
    )
