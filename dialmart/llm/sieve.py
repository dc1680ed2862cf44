"""Filter out text that cannot be part of a duplicate substring before sorting suffixes.

Each window selects a long *anchor* (a minimizer) based only on its own bytes, so identical windows
select identical anchors. If an anchor's hash is unique in the corpus, so are its windows. Hash
collisions are safe: a false positive only passes more text to the suffix arrays, which compare
bytes.

A *position* (stored in `places`) packs a hash of the text's id and origin with the index of the
16-byte cell where an anchor starts. A *lane* is a shuffle bucket.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialmart.llm.arrays import GOLDEN_RATIO_64, runs
from dialmart.llm.bundles import (
    Batches,
    pack_by_lane,
    apply_by_lane,
    chunk_by_weight,
    unpack_numbers,
    pack,
)
from dialmart.llm.texts import flatten_bytes, byte_ngrams, limit_arrow_batch_size
from dialmart.operators.joins import lookup_join

_KEY_BITS, _CELL_BITS, _CELL_BYTES = 36, 27, 16
_HASH_BITS = 43
# Longer duplicates are covered by windows of this size. The cap keeps chunk offsets within 16 bits.
_MAX_WINDOW_BYTES = 128
_WINDOWS_PER_BATCH = (1 << 16) - _MAX_WINDOW_BYTES
_ANCHORS_PER_BATCH = 1 << 19
_TEXT_BYTES_PER_BUCKET = 8 << 20
# A row with null `hashes` holds positions whose hashes are already known to be duplicates.
_SHUFFLE_SCHEMA = "lane bigint, places binary, hashes binary"
_SPANS_SCHEMA = "key bigint, stretches array<struct<start: bigint, length: bigint>>"


def find_candidate_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return spans that fully cover every duplicated window in the (doc_id, origin, text) rows."""
    total_bytes = texts.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lanes = max(4 * num_partitions, total_bytes // _TEXT_BYTES_PER_BUCKET)
    window = min(window, _MAX_WINDOW_BYTES)

    keyed = limit_arrow_batch_size(texts).select(_key().alias("key"), "text")
    anchors = keyed.mapInArrow(
        partial(_partition_anchors, window=window, lanes=lanes), _SHUFFLE_SCHEMA
    )
    positions = apply_by_lane(
        anchors, partial(_match_anchors, lanes=lanes), _SHUFFLE_SCHEMA
    )
    return apply_by_lane(
        positions, partial(_merge_positions_into_spans, window=window), _SPANS_SCHEMA
    )


def extract_passages(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Return (doc_id, origin, text) for each span, with `origin` advanced to its first byte."""
    keyed = texts.withColumns({"key": _key(), "text": F.col("text").cast("binary")})
    joined = lookup_join(keyed, spans, ["key"], "inner")
    start = F.col("start").cast("int")
    length = F.col("length").cast("int")
    return joined.select("doc_id", "origin", "text", F.inline("stretches")).select(
        "doc_id",
        (F.col("origin") + start).alias("origin"),
        F.substring("text", start + 1, length).alias("text"),
    )


def _key() -> Column:
    return F.shiftrightunsigned(F.xxhash64("doc_id", "origin"), 64 - _KEY_BITS)


def _anchor_bytes(window: int) -> int:
    return min(2 * window // 3, 32)


def _extract_anchors(
    batches: Batches, window: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield anchor hashes and positions. A window spanning two texts adds a harmless anchor."""
    anchor_size = _anchor_bytes(window)
    ngram_size = min(anchor_size, 8)
    num_candidates = window - anchor_size + 1
    for batch in batches:
        (data, text_offsets), keys = (
            flatten_bytes(batch["text"]),
            batch["key"].to_numpy(),
        )
        for chunk_start in range(0, len(data) - window + 1, _WINDOWS_PER_BATCH):
            ngrams = byte_ngrams(
                data[chunk_start : chunk_start + _WINDOWS_PER_BATCH + window - 1],
                ngram_size,
            )
            ranks = ngrams[: len(ngrams) - anchor_size + ngram_size].astype(
                np.uint32
            ) * np.uint32(GOLDEN_RATIO_64 >> 32)
            minima = ranks & 0xFFFF0000 | np.arange(len(ranks), dtype=np.uint32)
            covered = 1
            while covered < num_candidates:
                step = min(covered, num_candidates - covered)
                minima = np.minimum(minima[:-step], minima[step:])
                covered = covered + step

            anchor_starts = (minima[runs(minima)[0]] & 0xFFFF).astype(np.int64)
            hashes = np.zeros(len(anchor_starts), np.uint64)
            for offset in (
                *range(0, anchor_size - ngram_size, ngram_size),
                anchor_size - ngram_size,
            ):
                hashes = (
                    hashes ^ hashes >> 32 ^ ngrams[offset:][anchor_starts]
                ) * GOLDEN_RATIO_64
            text_idx = (
                np.searchsorted(text_offsets, chunk_start + anchor_starts, "right") - 1
            )
            cells = (
                chunk_start + anchor_starts - text_offsets[text_idx]
            ) // _CELL_BYTES
            yield hashes >> (64 - _HASH_BITS), keys[text_idx] << _CELL_BITS | cells


def _partition_anchors(batches: Batches, window: int, lanes: int) -> Batches:
    """Partition anchors by hash, deduplicating within each chunk to avoid hot keys."""
    for chunk in chunk_by_weight(
        _extract_anchors(batches, window),
        _ANCHORS_PER_BATCH,
        lambda anchors: len(anchors[0]),
    ):
        hashes, positions, duplicate_positions = _find_duplicate_hashes(
            *map(np.concatenate, zip(*chunk))
        )
        lane_ids = (hashes >> (_HASH_BITS - 32)) * lanes >> 32
        yield pack_by_lane(lane_ids, places=positions, hashes=hashes.astype(np.uint32))
        yield _partition_by_text(duplicate_positions, lanes)


def _match_anchors(arriving: Iterator[Batches], lanes: int) -> Batches:
    def find_duplicate_positions(lane_batches: Batches) -> np.ndarray:
        rows = pa.concat_batches(list(lane_batches))
        confirmed = rows.filter(rows["hashes"].is_null())
        candidates = rows.drop_null()
        *_, matched = _find_duplicate_hashes(
            unpack_numbers(candidates["hashes"], np.uint32),
            unpack_numbers(candidates["places"], np.int64),
        )
        return np.concatenate([unpack_numbers(confirmed["places"], np.int64), matched])

    for chunk in chunk_by_weight(
        map(find_duplicate_positions, arriving), _ANCHORS_PER_BATCH
    ):
        yield _partition_by_text(np.concatenate(chunk), lanes)


def _find_duplicate_hashes(
    hashes: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct hashes, one position per hash, and all positions of duplicate hashes."""
    index_bits = len(hashes).bit_length()
    packed = np.sort(
        hashes.astype(np.uint64) << index_bits | np.arange(len(hashes), dtype=np.uint64)
    )
    hashes = packed >> index_bits
    positions = positions[packed.view(np.int64) & (1 << index_bits) - 1]
    starts, counts = runs(hashes)
    return hashes[starts], positions[starts], positions[np.repeat(counts > 1, counts)]


def _partition_by_text(positions: np.ndarray, lanes: int) -> pa.RecordBatch:
    positions = np.sort(positions)
    positions = positions[runs(positions)[0]]
    rows = pack_by_lane((positions >> _CELL_BITS) % lanes, places=positions)
    return rows.append_column("hashes", pa.nulls(len(rows), pa.binary()))


def _merge_positions_into_spans(arriving: Iterator[Batches], window: int) -> Batches:
    for lane_batches in arriving:
        positions = np.sort(
            np.concatenate(
                [unpack_numbers(batch["places"], np.int64) for batch in lane_batches]
            )
        )
        keys, cells = np.divmod(positions, 1 << _CELL_BITS)
        start = np.maximum(cells * _CELL_BYTES - window + _anchor_bytes(window), 0)
        end = (cells + 1) * _CELL_BYTES - 1 + window
        is_new_span = np.append(True, (keys[1:] != keys[:-1]) | (start[1:] > end[:-1]))
        keys = keys[is_new_span]
        start = start[is_new_span]
        end = end[np.roll(is_new_span, -1)]

        key_starts, _ = runs(keys)
        spans = pa.StructArray.from_arrays([start, end - start], ["start", "length"])
        spans_by_key = pack(spans, np.append(key_starts, len(keys)))
        yield pa.record_batch({"key": keys[key_starts], "stretches": spans_by_key})
