"""Map-side and reduce-side processing for the sort that builds a batch's suffix array.

Both sides use `SCAN_SCHEMA`, which has four kinds of row:

* `ENTRY`: a few of the batch's entries from one shard, sorted by head (key prefix), each followed
  by its document id and position. Entries are packed because Spark's overhead is mostly per row,
  and the scan merges sorted runs anyway.
* `BLOCK`: a head followed by `length` sorted, compressed entries from one level and shard.
* `SPAN`: a byte range of a document that duplicates earlier text.
* `CROWDED`: the text of an entry whose anchor is a hot key, too frequent for one task. A *marker*
  (a head-only entry) replaces it in the array and routes all existing and future entries for that
  anchor to the hot-key path, where a regular aggregation compares them window by window.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from dialmart.llm.arrays import lengths_to_offsets, concat_ranges, runs
from dialmart.llm.suffixes import (
    SHARD_BYTES,
    Entries,
    EntryLayout,
    Spans,
    as_strings,
    factorize_rows,
    has_earlier_duplicate,
)
from dialmart.llm.texts import NO_TEXT, binary_array, flatten_bytes

ENTRY, BLOCK, SPAN, CROWDED = range(4)
SCAN_SCHEMA = "kind int, data binary, doc_id bigint, place bigint, length bigint"
_CONDENSED_AT_ONCE = 150_000
_SCANNED_AT_ONCE = 50_000
_ENTRIES_PER_BLOCK = 16_384
_ENTRIES_PER_ROW = 8


def batch_entries(
    batches: Iterator[pa.RecordBatch], layout: EntryLayout, crowd: int
) -> Iterator[pa.RecordBatch]:
    """Convert (doc_id, origin, text) to entries, handling local duplicates and hot keys early."""
    buffer = []
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        origins = batch["origin"].to_numpy()
        for entries in layout.entries(batch["text"], doc_ids, origins):
            buffer.append(entries)
            if sum(len(chunk.rows) for chunk in buffer) >= _CONDENSED_AT_ONCE:
                yield from _compact_entries(Entries.join(buffer), layout, crowd)
                buffer = []
    if buffer:
        yield from _compact_entries(Entries.join(buffer), layout, crowd)


class MergeScan:
    """Single-pass merge of a batch's entries and the index levels' blocks, sorted by `data`.

    Once a row with a given head is read, all entries with smaller heads have been read and can be
    flushed. Regardless of index size, a task therefore buffers only a fixed number of entries, one
    block per level, and the rows that extend past the current head. There is at most one such row
    per compacted chunk of entries, and all belong to the same shard.

    In a block row, `doc_id` is the last indexed document and `place` is 1 if its level is being
    merged.
    """

    def __init__(self, layout: EntryLayout, store: bool):
        self._layout, self._store = layout, store
        self._held: list[Entries] = []

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield duplicate spans, hot-key rows and the blocks of the new level."""
        head_size = self._layout.head
        width = self._layout.width
        for batch in batches:
            kind = batch["kind"].to_numpy()
            yield batch.filter((kind == SPAN) | (kind == CROWDED))

            data, offsets = flatten_bytes(batch["data"].filter(kind == ENTRY))
            rows, metadata = np.hsplit(data.reshape(-1, width + 16), [width])
            doc_ids, positions = metadata.copy().view("<i8").T
            self._held.append(
                Entries(rows, doc_ids, positions, np.full(len(rows), self._store))
            )

            for block in batch.filter(kind == BLOCK).to_pylist():
                yield from self._settle_before(block["data"][:head_size])
                decompressed = pa.decompress(
                    block["data"][head_size:], block["length"] * width, "zstd"
                )
                indexed_rows = np.frombuffer(decompressed, np.uint8).reshape(-1, width)
                self._held.append(
                    Entries.placeless(
                        indexed_rows, block["doc_id"], bool(block["place"])
                    )
                )
            if len(rows):
                yield from self._settle_before(
                    data[offsets[-2] :][:head_size].tobytes()
                )
        if self._held:
            yield from self._settle(self._merged())

    def _merged(self) -> Entries:
        """Merge the buffered runs. They are presorted, so a stable string sort acts as a merge."""
        entries = Entries.join(self._held)
        return entries.pick(np.argsort(as_strings(entries.rows), kind="stable"))

    def _settle_before(self, current_head: bytes) -> Iterator[pa.RecordBatch]:
        if sum(len(chunk.rows) for chunk in self._held[1:]) < _SCANNED_AT_ONCE:
            return
        entries = self._merged()
        heads = as_strings(entries.rows[:, : self._layout.head])
        start, end = (
            np.searchsorted(heads, current_head, side) for side in ("left", "right")
        )
        ready, current, pending = map(
            entries.pick, np.split(np.arange(len(heads)), [start, end])
        )
        if end - start > _SCANNED_AT_ONCE:
            yield _hot_key_rows(current, self._layout)
            current = _build_markers(current.rows[:1], self._layout, self._store)
        self._held = [Entries.join([current, pending])]
        yield from self._settle(ready)

    def _settle(self, entries: Entries) -> Iterator[pa.RecordBatch]:
        layout = self._layout
        starts, sizes = runs(as_strings(entries.rows[:, : layout.head]))
        is_marker = _is_marker(entries.rows, layout)
        is_hot_key = np.repeat(np.logical_or.reduceat(is_marker, starts), sizes)
        yield _hot_key_rows(entries.pick(is_hot_key), layout)

        min_ids, max_ids = (
            ufunc.reduceat(entries.doc, starts) for ufunc in (np.minimum, np.maximum)
        )
        candidate_idx = np.flatnonzero(
            np.repeat(min_ids < max_ids, sizes) & ~is_hot_key
        )
        is_duplicate = has_earlier_duplicate(
            entries.rows.take(candidate_idx, axis=0), entries.doc[candidate_idx]
        )
        yield _span_rows(layout.whole_spans(entries.pick(candidate_idx[is_duplicate])))
        yield _span_rows(
            layout.repeated_windows(entries.pick(candidate_idx[~is_duplicate]))
        )

        should_store = entries.stored & (is_marker | ~is_hot_key)
        should_store[candidate_idx[is_duplicate]] = False
        yield from _block_rows(entries.rows.compress(should_store, axis=0), layout)


def _compact_entries(
    entries: Entries, layout: EntryLayout, crowd: int
) -> Iterator[pa.RecordBatch]:
    is_duplicate = has_earlier_duplicate(entries.rows, entries.doc)
    yield _span_rows(layout.whole_spans(entries.pick(is_duplicate)))

    anchor_ids = factorize_rows(entries.rows[:, : layout.head])
    is_hot_key = ~is_duplicate & (
        np.bincount(anchor_ids, ~is_duplicate)[anchor_ids] > crowd
    )
    yield _hot_key_rows(entries.pick(is_hot_key), layout)

    marker_idx = np.flatnonzero(is_hot_key)[
        np.unique(anchor_ids[is_hot_key], return_index=True)[1]
    ]
    yield _entry_rows(entries.pick(~is_duplicate & ~is_hot_key), layout)
    yield _entry_rows(
        _build_markers(entries.rows[marker_idx], layout, stored=True), layout
    )


def _entry_rows(entries: Entries, layout: EntryLayout) -> pa.RecordBatch:
    order = np.argsort(as_strings(entries.rows[:, : layout.head]), kind="stable")
    rows, doc_ids, positions, _ = entries.pick(order)
    packed = np.hstack(
        [rows, np.column_stack([doc_ids, positions]).astype("<i8").view(np.uint8)]
    )
    _, shard_sizes = runs(as_strings(rows[:, :SHARD_BYTES]))
    row_starts = np.flatnonzero(
        concat_ranges(np.zeros_like(shard_sizes), shard_sizes) % _ENTRIES_PER_ROW == 0
    )
    data = binary_array(packed, packed.shape[1] * np.append(row_starts, len(rows)))
    return _rows(ENTRY, len(row_starts), data=data)


def _build_markers(rows: np.ndarray, layout: EntryLayout, stored: bool) -> Entries:
    markers = np.full_like(rows, NO_TEXT)
    markers[:, : layout.head] = rows[:, : layout.head]
    return Entries.placeless(markers, 0, stored)


def _is_marker(rows: np.ndarray, layout: EntryLayout) -> np.ndarray:
    return (rows[:, layout.head] == NO_TEXT) & (rows[:, -1] == NO_TEXT)


def _span_rows(spans: Spans) -> pa.RecordBatch:
    doc_ids, positions, lengths = spans.joined()
    return _rows(SPAN, len(doc_ids), doc_id=doc_ids, place=positions, length=lengths)


def _hot_key_rows(entries: Entries, layout: EntryLayout) -> pa.RecordBatch:
    rows, doc_ids, positions, _ = entries.pick(~_is_marker(entries.rows, layout))
    texts = layout.texts(rows)
    lengths = layout.lengths(rows)
    data = binary_array(texts[texts != NO_TEXT], lengths_to_offsets(lengths))
    return _rows(
        CROWDED, len(rows), data=data, doc_id=doc_ids, place=positions, length=lengths
    )


def _block_rows(rows: np.ndarray, layout: EntryLayout) -> Iterator[pa.RecordBatch]:
    rows = rows.take(runs(as_strings(rows))[0], axis=0)
    codec = pa.Codec("zstd", 3)
    for start, size in zip(*runs(as_strings(rows[:, :SHARD_BYTES]))):
        for block in np.array_split(
            rows[start : start + size], -(-size // _ENTRIES_PER_BLOCK)
        ):
            data = block[0, : layout.head].tobytes() + codec.compress(
                block.ravel(), asbytes=True
            )
            yield _rows(BLOCK, 1, data=pa.array([data]), length=np.array([len(block)]))


def _rows(kind: int, num_rows: int, **columns: pa.Array | np.ndarray) -> pa.RecordBatch:
    defaults = {
        "kind": np.full(num_rows, kind, np.int32),
        "data": pa.nulls(num_rows, pa.binary()),
    }
    defaults |= dict.fromkeys(
        ("doc_id", "place", "length"), np.zeros(num_rows, np.int64)
    )
    return pa.record_batch(defaults | columns)
