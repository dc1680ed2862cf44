"""Exact substring deduplication using a log-structured index of suffix arrays.

Documents are added in batches, ordered by `doc_id`. Spark sorts each batch's suffixes into an array
and, in the same pass, merge-scans it against every existing level for long matches. Levels of
similar size are merged (Bentley and Saxe, 1980), so n batches produce about log n levels and each
entry is rewritten about log n times. Duplicates are found by comparing bytes, never hashes.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import astuple
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialmart.llm.arrays import lengths_to_offsets
from dialmart.llm.sieve import extract_passages, find_candidate_spans
from dialmart.llm.suffix_scan import (
    BLOCK,
    CROWDED,
    ENTRY,
    SCAN_SCHEMA,
    SPAN,
    MergeScan,
    batch_entries,
)
from dialmart.llm.suffixes import NO_POSITION, SHARD_BYTES, EntryLayout, Spans
from dialmart.llm.texts import (
    binary_array,
    blocks,
    flatten_bytes,
    limit_arrow_batch_size,
    unique_column_name,
    sanitize_text,
)
from dialmart.operators.joins import lookup_join, union_all
from dialmart.scratch import Workspace, materialise

_MAX_DOC_ID = 2**63 - 1
# `place` packs a byte offset (low bits) with a checksum that distinguishes texts sharing an id.
_OFFSET_BITS = 31
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class IndexLevel(NamedTuple):
    """One index level: its document count and the scan output that holds its suffix array."""

    documents: int
    table: DataFrame

    @property
    def blocks(self) -> DataFrame:
        """The suffix array as sorted blocks."""
        return self.table.filter(F.col("kind") == BLOCK)


class SuffixIndex:
    """Incremental index that finds substrings also present in documents with lower ids.

    `shards` caps the parallelism of a scan and defaults to eight per shuffle partition. An anchor
    is treated as a hot key once it occurs in more than `crowd` distinct contexts within a few
    megabytes of text. Neither setting affects the result. Tables are stored in `workspace`.

    Matches never cross shards, so an index can cover just one `part` of the shards. The union of
    the results from all `parts` equals the result from a full index.
    """

    def __init__(
        self,
        workspace: Workspace,
        min_bytes: int = 50,
        shards: int | None = None,
        part: int = 0,
        parts: int = 1,
        crowd: int = 256,
    ):
        if min_bytes < 2:
            raise ValueError("a repeat must be at least 2 bytes long")
        shards = shards or 8 * int(
            workspace.spark.conf.get("spark.sql.shuffle.partitions")
        )
        self.levels: list[IndexLevel] = []
        self._workspace, self._crowd = workspace, crowd
        self._layout = EntryLayout(min_bytes, shards, part, parts)
        self._last_id: int | None = None
        self._found = workspace.spark.createDataFrame([], SCAN_SCHEMA).limit(0)

    def add(self, docs: DataFrame, store: bool = True) -> None:
        """Scan a batch against itself and all levels. Its ids must exceed all previous ids.

        If `store` is false (e.g. for the final batch), no level is written and later batches cannot
        match against this one. `docs` must be read from files so that a retried task sees the same
        rows in the same order.
        """
        self.add_passages(_as_passages(docs), store)

    def add_passages(self, texts: DataFrame, store: bool = True) -> None:
        """Like `add`, for passages with `doc_id`, `origin` (first byte's position) and `text`."""
        num_docs, min_id, max_id = texts.agg(
            F.count("*"), F.min("doc_id"), F.max("doc_id")
        ).first()
        if not num_docs:
            return
        if self._last_id is not None and min_id <= self._last_id:
            raise ValueError(
                f"the index has ids up to {self._last_id}; this batch has {min_id}"
            )

        retained, to_merge = list(self.levels), []
        while store and retained and retained[-1].documents < math.sqrt(2) * num_docs:
            to_merge.append(retained.pop())
            num_docs += to_merge[-1].documents

        with _eager_shuffle_cleanup(texts.sparkSession):
            results = scanned = self._workspace.save(
                self._scan(texts, retained, to_merge, store)
            )
        if store:
            self._workspace.release(*(level.table for level in to_merge))
            self.levels = [*retained, IndexLevel(num_docs, scanned)]
            # Results must outlive the level. Copying is cheaper than separating them with a sort.
            results = self._workspace.save(scanned.filter(F.col("kind") != BLOCK))
        self._found, self._last_id = self._found.union(results), max_id

    def repeats(self) -> DataFrame:
        """Return the duplicate spans in batches added since the index was created or loaded.

        Rows are (doc_id, text_crc, start, end), and spans may overlap. A null id is reported as the
        maximum signed 64-bit integer.
        """
        columns = ["doc_id", "place", "length"]
        spans = (
            self._of_kind(SPAN)
            .select(columns)
            .union(self._crowded_repeats().select(columns))
        )
        text_crc = F.shiftright("place", _OFFSET_BITS)
        start = F.col("place") % (1 << _OFFSET_BITS)
        sorted_spans = spans.repartition("doc_id", text_crc).sortWithinPartitions(
            "place", "doc_id"
        )
        return sorted_spans.mapInArrow(_merge_spans, spans.schema).select(
            "doc_id",
            text_crc.alias("text_crc"),
            start.alias("start"),
            (start + F.col("length")).alias("end"),
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory so that `load` can resume from it."""
        self._of_kind(CROWDED).write.parquet(f"{path}/crowded")
        for level_idx, level in enumerate(self.levels):
            level.blocks.write.parquet(f"{path}/level-{level_idx}")
        sizes = [level.documents for level in self.levels]
        settings = self._workspace.spark.createDataFrame(
            [(*astuple(self._layout), self._crowd, self._last_id, sizes)],
            "min_bytes int, shards int, part int, parts int, crowd int, last_id bigint, "
            "levels array<bigint>",
        )
        settings.write.parquet(f"{path}/settings")

    @classmethod
    def load(cls, workspace: Workspace, path: str) -> "SuffixIndex":
        """Load a saved index without modifying its directory."""
        reader = workspace.spark.read.schema(SCAN_SCHEMA)
        *settings, last_id, sizes = workspace.spark.read.parquet(
            f"{path}/settings"
        ).first()
        index = cls(workspace, *settings)
        index._last_id = last_id
        index._found = reader.parquet(f"{path}/crowded").withColumn(
            "place", F.lit(NO_POSITION)
        )
        index.levels = [
            IndexLevel(size, reader.parquet(f"{path}/level-{n}"))
            for n, size in enumerate(sizes)
        ]
        return index

    def _scan(
        self,
        texts: DataFrame,
        retained: list[IndexLevel],
        to_merge: list[IndexLevel],
        store: bool,
    ) -> DataFrame:
        layout = self._layout
        last_id = F.lit(self._last_id).cast("bigint")
        entries = limit_arrow_batch_size(texts).mapInArrow(
            partial(batch_entries, layout=layout, crowd=self._crowd), SCAN_SCHEMA
        )
        levels = [
            level.blocks.withColumns(
                {"doc_id": last_id, "place": F.lit(merge_flag).cast("bigint")}
            )
            for merge_flag, group in enumerate([retained, to_merge])
            for level in group
        ]
        # Span and hot-key rows pass through unchanged, so they can go to any partition.
        shard = F.xxhash64(F.substring("data", 1, SHARD_BYTES))
        partition_key = F.when(F.col("kind").isin(ENTRY, BLOCK), shard).otherwise(
            F.xxhash64("doc_id", "place")
        )
        sorted_rows = (
            union_all([entries, *levels])
            .repartition(partition_key)
            .sortWithinPartitions("data")
        )
        return sorted_rows.mapInArrow(
            lambda batches: MergeScan(layout, store).run(batches), SCAN_SCHEMA
        )

    def _of_kind(self, kind: int) -> DataFrame:
        return self._found.filter(F.col("kind") == kind)

    def _crowded_repeats(self) -> DataFrame:
        window_size = self._layout.window
        shift = F.col("shift")
        shifts = F.explode(
            F.sequence(F.lit(0), F.col("length").cast("int") - window_size)
        )
        windows = (
            self._of_kind(CROWDED)
            .withColumn("shift", shifts)
            .withColumn("data", F.substring("data", shift + 1, F.lit(window_size)))
        )
        id_ranges = windows.groupBy("data").agg(
            F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
        )
        with_position = windows.filter(F.col("place") != NO_POSITION)
        matched = lookup_join(
            with_position,
            id_ranges.filter(F.col("first") < F.col("last")),
            ["data"],
            "inner",
        )
        return matched.filter(F.col("first") < F.col("doc_id")).withColumns(
            {"place": F.col("place") + shift, "length": F.lit(window_size)}
        )


def find_repeats(
    docs: DataFrame, min_bytes: int = 50, batches: int = 4, parts: int = 2, **settings
) -> DataFrame:
    """Index a stored table in batches of consecutive ids and return `SuffixIndex.repeats`.

    The full corpus is available up front, so provably unique spans are filtered out first. The
    index is built and released in `parts` passes, which divides scratch space by `parts` but reads
    the remaining passages once per pass. More `batches` mean smaller shuffles but more level scans.
    """
    texts = _as_passages(docs)
    quantiles = [batch / batches for batch in range(1, batches + 1)]
    with Workspace(docs.sparkSession) as workspace, _eager_shuffle_cleanup(
        docs.sparkSession
    ):
        candidate_spans = workspace.save(find_candidate_spans(texts, max(min_bytes, 2)))
        passages = workspace.save(extract_passages(texts, candidate_spans))
        boundaries = (
            passages.agg(F.percentile_approx("doc_id", quantiles)).first()[0] or []
        )
        results = []
        for part in range(parts):
            index = SuffixIndex(
                workspace, min_bytes, part=part, parts=parts, **settings
            )
            for low, high in pairwise(
                [None, *sorted(set(boundaries[:-1]) - {_MAX_DOC_ID}), None]
            ):
                index.add_passages(
                    passages.filter(_ids_between(low, high)), store=high is not None
                )
            workspace.release(*(level.table for level in index.levels))
            results.append(index.repeats())
        return materialise(union_all(results))


def remove_repeats(docs: DataFrame, min_bytes: int = 50, **settings) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, maximal `removed` spans and `kept` bytes.

    A byte of the UTF-8 text is removed if it is in a substring of length `min_bytes` that also
    occurs in a document with a lower id. Matching uses the original text, before any removal.

    Null or empty text has zero bytes; long text is indexed in full, in chunks. Rows with the same
    id are not deduplicated against each other, and each produces a row. Null ids sort last. Other
    columns are ignored. Empty input returns an empty result.
    """
    texts = docs.select("doc_id", "text")
    deduplicated = _with_spans_removed(
        texts, find_repeats(texts, min_bytes, **settings), "cut", False
    )
    n_bytes = F.octet_length(sanitize_text()).cast("bigint")
    return deduplicated.select(
        "doc_id", n_bytes.alias("n_bytes"), "cut.removed", "cut.kept"
    )


def strip_repeats(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    """Remove the `repeats` spans from `text`, preserving all other columns.

    Spans are expanded to UTF-8 character boundaries. Null text stays null.
    """
    result_col = unique_column_name(docs, "cut")
    stripped_text = F.when(
        F.col("text").isNotNull(), F.col(result_col)["kept"].cast("string")
    )
    return (
        _with_spans_removed(docs, repeats, result_col, True)
        .withColumn("text", stripped_text)
        .drop(result_col)
    )


def _rank() -> Column:
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_DOC_ID))


def _text_crc() -> Column:
    return F.zeroifnull(F.crc32(F.col("text").cast("binary")))


def _as_passages(docs: DataFrame) -> DataFrame:
    return docs.select(
        _rank().alias("doc_id"),
        F.shiftleft(_text_crc(), _OFFSET_BITS).alias("origin"),
        sanitize_text().alias("text"),
    )


def _merge_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = Spans(*(column.to_numpy() for column in batch.columns))
        yield pa.record_batch(list(spans.joined()), names=batch.column_names)


def _ids_between(low: int | None, high: int | None) -> Column:
    """Build the predicate `low < doc_id <= high` in a form that supports predicate pushdown."""
    doc_id = F.col("doc_id")
    above_low = F.lit(True) if low is None else doc_id > low
    return above_low if high is None else above_low & (doc_id <= high)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a job ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _with_spans_removed(
    docs: DataFrame, repeats: DataFrame, result_col: str, whole_chars: bool
) -> DataFrame:
    def strip_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_remove_spans(texts[b], spans[b], whole_chars) for b in blocks(texts)]
        )

    key_col = unique_column_name(docs, "key")
    spans_by_doc = repeats.groupBy(F.struct("doc_id", "text_crc").alias(key_col)).agg(
        F.collect_set(F.shiftleft("start", _OFFSET_BITS) + F.col("end")).alias(
            result_col
        )
    )
    keyed = docs.withColumn(
        key_col, F.struct(_rank().alias("doc_id"), _text_crc().alias("text_crc"))
    )
    result_type = "removed array<struct<start: bigint, end: bigint>>, kept binary"
    # Nondeterministic so Spark does not inline it into a later filter and rerun it in a new worker.
    result = F.arrow_udf(strip_spans, result_type).asNondeterministic()(
        sanitize_text(), result_col
    )
    return (
        lookup_join(limit_arrow_batch_size(keyed), spans_by_doc, [key_col])
        .withColumn(result_col, result)
        .drop(key_col)
    )


def _remove_spans(texts: pa.Array, spans: pa.Array, whole_chars: bool) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    text_idx = pc.list_parent_indices(spans).to_numpy()
    start, end = (
        np.divmod(spans.flatten().to_numpy(), 1 << _OFFSET_BITS) + offsets[text_idx]
    )
    if whole_chars:
        is_continuation = np.append(data & 0xC0 == 0x80, False)
        for _ in range(3):
            start = start - is_continuation[start]
            end = end + is_continuation[end]

    order = np.argsort(start)
    text_idx = text_idx[order]
    start = start[order]
    end = np.maximum.accumulate(end[order])
    is_new_span = np.ones(len(start), bool)
    is_new_span[1:] = (start[1:] > end[:-1]) | (text_idx[1:] != text_idx[:-1])
    text_idx = text_idx[is_new_span]
    start = start[is_new_span]
    end = end[np.roll(is_new_span, -1)]

    segment_lengths = np.diff(
        np.column_stack([start, end]).ravel(), prepend=0, append=len(data)
    )
    kept_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    span_offsets = np.searchsorted(text_idx, np.arange(len(offsets))).astype(np.int32)
    text_start = offsets[text_idx]
    removed_spans = pa.StructArray.from_arrays(
        [start - text_start, end - text_start], ["start", "end"]
    )
    columns = [
        pa.ListArray.from_arrays(span_offsets, removed_spans),
        binary_array(
            kept_bytes, offsets - lengths_to_offsets(end - start)[span_offsets]
        ),
    ]
    return pa.StructArray.from_arrays(columns, ["removed", "kept"])
