"""Build sparse suffix array entries and find duplicate substrings in a sorted range of them.

A *window* is a substring of the minimum duplicate length. Its *anchor* is its minimizer, the short
substring with the smallest hash, so equal windows have their anchors at the same offset. Sorting
only the suffixes that start at anchors, about one in eighteen, therefore finds every duplicate.
Each entry stores the bytes of its windows, so an index level can be scanned without reading the
source texts.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from dialmart.llm.arrays import GOLDEN_RATIO_64, encode, concat_ranges
from dialmart.llm.texts import NO_TEXT, flatten_bytes, byte_ngrams

SHARD_BYTES = 4
# Sentinel position for already indexed entries, which can be matched but are never reported.
NO_POSITION = -1
_WINDOWS_PER_BATCH = 1 << 17
_LOW_HALF = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)


class Entries(NamedTuple):
    """Byte rows in `EntryLayout` format, with each entry's document and starting byte offset."""

    rows: np.ndarray
    doc: np.ndarray
    place: np.ndarray
    # Whether the entry belongs in the index level being written.
    stored: np.ndarray

    @staticmethod
    def join(parts: Iterable["Entries"]) -> "Entries":
        """Concatenate the parts in order."""
        return Entries(*map(np.concatenate, zip(*parts)))

    @staticmethod
    def placeless(rows: np.ndarray, doc: int, stored: bool) -> "Entries":
        """Create entries with no position, representing text from documents up to `doc`."""
        return Entries(
            rows, *(np.full(len(rows), value) for value in (doc, NO_POSITION, stored))
        )

    def pick(self, selector: np.ndarray) -> "Entries":
        """Select entries by index array or boolean mask."""
        indices = np.flatnonzero(selector) if selector.dtype == bool else selector
        return Entries(*(column.take(indices, axis=0) for column in self))


class Spans(NamedTuple):
    """Byte ranges within documents that duplicate earlier text."""

    doc: np.ndarray
    place: np.ndarray
    length: np.ndarray

    def joined(self) -> "Spans":
        """Merge each span into the previous one if it starts within it or at its end."""
        doc = self.doc
        start = self.place
        end = self.place + self.length
        is_first = np.ones(len(doc), bool)
        is_first[1:] = (
            (doc[1:] != doc[:-1]) | (start[1:] < start[:-1]) | (start[1:] > end[:-1])
        )
        first = np.flatnonzero(is_first)
        return Spans(
            doc[first], start[first], np.maximum.reduceat(end, first) - start[first]
        )


@dataclass(frozen=True)
class EntryLayout:
    """Byte layout of an entry: the anchor's shard, the suffix at the anchor, then the left context.

    Bytes outside the entry's own windows are `NO_TEXT`. The shard and anchor form its *head*.
    Entries are generated only for shards where `shard % parts == part`.
    """

    window: int
    shards: int
    part: int
    parts: int

    @property
    def anchor(self) -> int:
        """Anchor length in bytes. Shorter anchors give fewer entries but more chance matches."""
        return min(max(self.window // 3, 1), 16)

    @property
    def reach(self) -> int:
        """Maximum offset of an anchor within its window."""
        return self.window - self.anchor

    @property
    def head(self) -> int:
        """Head length in bytes."""
        return SHARD_BYTES + self.anchor

    @property
    def width(self) -> int:
        """Entry length in bytes."""
        return SHARD_BYTES + self.window + self.reach

    def entries(
        self, texts: pa.Array, doc: np.ndarray, base_offsets: np.ndarray
    ) -> Iterator[Entries]:
        """Yield entries covering each window of this part once. Texts start at `base_offsets`."""
        data, offsets = flatten_bytes(texts)
        for batch_start in range(0, len(data) - self.window + 1, _WINDOWS_PER_BATCH):
            batch = data[
                batch_start : batch_start + _WINDOWS_PER_BATCH + self.window - 1
            ]
            bounds = offsets - batch_start
            minimizers = self._least_anchors(batch)
            is_start = np.append(True, minimizers[1:] != minimizers[:-1])
            is_start[
                np.concatenate([bounds, bounds - self.window + 1]).clip(
                    0, len(minimizers) - 1
                )
            ] = True

            start = np.flatnonzero(is_start)
            end = np.append(start[1:], len(minimizers)) + self.window - 1
            text_idx = np.searchsorted(bounds, start, "right") - 1
            shard = (
                (minimizers[start] >> _HALF) * GOLDEN_RATIO_64 >> _HALF
            ) % np.uint64(self.shards)
            mask = (end <= bounds[text_idx + 1]) & (shard % self.parts == self.part)
            start = start[mask]
            end = end[mask]
            text_idx = text_idx[mask]
            shard = shard[mask]

            anchor = (minimizers[start] & _LOW_HALF).astype(np.int64)
            rows = self._rows(batch, shard, anchor, start, end)
            positions = base_offsets[text_idx] + start - bounds[text_idx]
            yield Entries(rows, doc[text_idx], positions, np.ones(len(rows), bool))

    def texts(self, rows: np.ndarray) -> np.ndarray:
        """Return the entries' bytes in text order, aligned on their anchors."""
        _, suffix, left_context = np.split(
            rows, [SHARD_BYTES, SHARD_BYTES + self.window], axis=1
        )
        return np.hstack([left_context, suffix])

    def lengths(self, rows: np.ndarray) -> np.ndarray:
        """Count the text bytes in each entry, excluding padding."""
        return np.count_nonzero(rows[:, SHARD_BYTES:] != NO_TEXT, axis=1)

    def whole_spans(self, entries: Entries) -> Spans:
        """Return a span covering the full text of each entry."""
        return Spans(entries.doc, entries.place, self.lengths(entries.rows))

    def repeated_windows(self, entries: Entries) -> Spans:
        """Find the windows of sorted entries that also occur in an earlier document's entry.

        An entry's longest common prefix (LCP) is always with a neighbour: in suffix order for
        matches extending right, and in reversed left-context order for matches extending left.
        Only windows that fit within those two LCPs need to be compared.
        """
        rows = entries.rows
        texts = self.texts(entries.rows)
        right_lcp = (
            _longest_common_prefixes(rows[:, : SHARD_BYTES + self.window]) - SHARD_BYTES
        )
        left_keys = np.hstack([rows[:, : self.head], texts[:, : self.reach][:, ::-1]])
        order = np.argsort(as_strings(left_keys), kind="stable")
        left_lcp = np.empty(len(rows), np.int64)
        left_lcp[order] = _longest_common_prefixes(left_keys[order]) - self.head

        num_candidates = np.maximum(left_lcp + right_lcp - self.window + 1, 0)
        entry_idx = np.repeat(np.arange(len(rows)), num_candidates)
        column = concat_ranges(self.reach - left_lcp, num_candidates)
        windows = sliding_window_view(texts, self.window, axis=1)[entry_idx, column]
        is_duplicate = has_earlier_duplicate(windows, entries.doc[entry_idx])
        entry_idx = entry_idx[is_duplicate]
        column = column[is_duplicate]
        positions = (
            entries.place[entry_idx]
            + column
            - (texts != NO_TEXT).argmax(axis=1)[entry_idx]
        )
        return Spans(
            entries.doc[entry_idx], positions, np.full(len(entry_idx), self.window)
        )

    def _least_anchors(self, data: np.ndarray) -> np.ndarray:
        """Return each window's minimizer: hash in the high 32 bits, position in the low 32 bits."""
        ngram_size = min(self.anchor, 8)
        ngrams = byte_ngrams(data, ngram_size)
        count = len(data) - self.anchor + 1
        hashes = (
            ngrams[:count] * GOLDEN_RATIO_64 ^ ngrams[self.anchor - ngram_size :]
        ) * GOLDEN_RATIO_64
        minimizers = hashes & ~_LOW_HALF | np.arange(count, dtype=np.uint64)
        covered = 1
        while covered <= self.reach:
            step = min(covered, self.reach + 1 - covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered = covered + step
        return minimizers

    def _rows(
        self,
        data: np.ndarray,
        shard: np.ndarray,
        anchor: np.ndarray,
        start: np.ndarray,
        end: np.ndarray,
    ) -> np.ndarray:
        context = sliding_window_view(
            np.pad(data, self.reach), self.reach + self.window
        )[anchor]
        # OR-ing with row n keeps the first n bytes and sets the rest to `NO_TEXT`.
        suffix_masks = np.triu(
            np.full((self.window + 1, self.window), NO_TEXT, np.uint8)
        )
        left_masks = suffix_masks[:, : self.reach][:, ::-1].copy()
        return np.hstack(
            [
                shard.astype(">u4").view(np.uint8).reshape(-1, SHARD_BYTES),
                context[:, self.reach :] | suffix_masks.take(end - anchor, axis=0),
                context[:, : self.reach] | left_masks.take(anchor - start, axis=0),
            ]
        )


def as_strings(rows: np.ndarray) -> np.ndarray:
    """View each row as a fixed-width byte string for sorting and comparison."""
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


def factorize_rows(rows: np.ndarray) -> np.ndarray:
    """Dictionary-encode rows as integer codes below `len(rows)`, one code per distinct row."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(rows).ravel())]
    return encode(pa.Array.from_buffers(pa.binary(rows.shape[1]), len(rows), buffers))[
        0
    ]


def has_earlier_duplicate(rows: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that also occur with a smaller `doc`."""
    codes = factorize_rows(rows)
    min_doc = np.full(len(rows), np.iinfo(np.int64).max)
    np.minimum.at(min_doc, codes, doc)
    return min_doc[codes] < doc


def _longest_common_prefixes(rows: np.ndarray) -> np.ndarray:
    """Return each sorted row's maximum LCP length with either neighbour, stopping at padding."""
    is_mismatch = np.ones((len(rows) + 1, rows.shape[1] + 1), bool)
    is_mismatch[1:-1, :-1] = rows[1:] != rows[:-1]
    is_mismatch[1:, SHARD_BYTES:-1] |= rows[:, SHARD_BYTES:] == NO_TEXT
    lcp = is_mismatch.argmax(axis=1)
    return np.maximum(lcp[:-1], lcp[1:])
