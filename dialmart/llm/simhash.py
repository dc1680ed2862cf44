"""Near-duplicate detection using SimHash fingerprints and anchor points.

The anchors are the codewords of a covering code (Afrati et al., "Anchor-points algorithms for
Hamming and edit distances using MapReduce", 2014). Each distinct fingerprint is assigned a home
anchor. It is replicated to the anchors within the covering radius plus the distance threshold and
compared with the fingerprints assigned to them, so there are no false negatives. Fingerprints are
deduplicated first, and the comparison is an equi-join on the anchor, which lets adaptive query
execution split skewed partitions.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialmart.llm.arrays import lengths_to_offsets
from dialmart.llm.covering import CoveringCode
from dialmart.llm.texts import (
    limit_arrow_batch_size,
    apply_text_udf,
    unique_column_name,
    split_words,
)
from dialmart.operators.components import find_component_roots
from dialmart.operators.joins import lookup_join
from dialmart.scratch import checkpoint

_FINGERPRINTS_PER_BATCH = 2048


def simhash(
    text: Column | str = "text", shingle_words: int = 3, seed: int = 42
) -> Column:
    """Return the SimHash fingerprint of the full text as a signed 64-bit integer.

    The text is ASCII-lowercased. A shingle is `shingle_words` consecutive words joined by spaces,
    or all words if there are fewer. A bit is set if it is set in the XXH64 hash of more than half
    the shingles, counting duplicates. Null text and text without words have fingerprint 0.
    """
    return apply_text_udf(
        partial(_compute_fingerprints, width=shingle_words, seed=seed), "bigint", text
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return one (node, other) row per pair within Hamming distance `max_distance`.

    The input `fingerprint` values must be distinct.
    """
    code = CoveringCode(max_distance)

    def get_home_anchors(values: pa.Array) -> pa.Array:
        return pa.array(code.homes(values.to_numpy()))

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _FINGERPRINTS_PER_BATCH):
                values = batch[0].slice(offset, _FINGERPRINTS_PER_BATCH).to_numpy()
                anchors = code.anchors(values)
                # Matching is symmetric, so only replicate the side with the lower home anchor.
                row, column = np.nonzero(anchors >= anchors[:, :1])
                columns = {
                    "anchor": anchors[row, column],
                    "other": values[row],
                    "away": column > 0,
                }
                yield pa.record_batch(columns)

    nodes = fingerprints.select(F.col("fingerprint").alias("node"))
    assigned = nodes.withColumn("home", F.arrow_udf(get_home_anchors, "bigint")("node"))
    replicas = nodes.mapInArrow(replicate, "anchor bigint, other bigint, away boolean")
    node, other = F.col("node"), F.col("other")
    is_match = (F.bit_count(node.bitwiseXOR(other)) <= max_distance) & (
        F.col("away") | (node < other)
    )
    pairs = replicas.join(
        assigned, F.col("anchor").eqNullSafe(F.col("home")) & is_match
    )
    return pairs.select(node, other)


def cluster_by_simhash(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Cluster documents into connected components of near-duplicates.

    Returns each row's `doc_id`, `fingerprint` and `component_id`, the lowest id in its component.
    Fingerprints are connected if their Hamming distance is at most `max_distance`. `kept` flags the
    cluster representative, and `text_hash` distinguishes rows that share an id.

    Null and empty texts have fingerprint 0 and are clustered normally; long texts are not
    truncated. A tied bit is 0. Duplicate rows each produce a row. Rows with null ids are clustered
    too, but `component_id` is null only if all ids in the cluster are null. Other columns are
    ignored. Empty input returns an empty result.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    text_hash = F.xxhash64("text").alias("text_hash")
    hashed_docs = checkpoint(
        limit_arrow_batch_size(docs).select("doc_id", fingerprint, text_hash)
    )
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash"
    )
    fingerprints = checkpoint(
        hashed_docs.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    roots = find_component_roots(find_near_duplicate_pairs(fingerprints, max_distance))
    components = fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    components = components.withColumn("root", F.coalesce("root", "fingerprint"))
    representatives = components.groupBy("root").agg(F.min("first").alias("leader"))
    assignments = lookup_join(components, representatives, ["root"], "inner").select(
        "fingerprint", "leader"
    )
    return lookup_join(hashed_docs, assignments, ["fingerprint"], "inner").select(
        "doc_id",
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        (sort_key == F.col("leader")).alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row per cluster, choosing the lowest id and preserving all columns."""
    key_col = unique_column_name(docs, "key")
    clusters = cluster_by_simhash(docs, shingle_words, max_distance)
    representatives = clusters.filter("kept").select(
        F.struct("doc_id", "text_hash").alias(key_col)
    )
    keyed = docs.withColumn(
        key_col, F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    )
    return (
        keyed.dropDuplicates([key_col])
        .join(representatives.distinct(), key_col, "left_semi")
        .drop(key_col)
    )


def _compute_fingerprints(texts: pa.Array, width: int, seed: int) -> pa.Array:
    shingles, text_idx = _extract_shingles(texts, width)
    encoded = shingles.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, encoded, repeat(seed)), "<u8", len(encoded)
    )

    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    bit_counts = [
        np.bincount(text_idx * 256 + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = (
        2 * np.hstack(bit_counts) > np.bincount(text_idx, minlength=len(texts))[:, None]
    )
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def _extract_shingles(texts: pa.Array, width: int) -> tuple[pa.Array, np.ndarray]:
    """Return all shingles and the index of each shingle's source text."""
    words, text_idx = split_words(pc.ascii_lower(texts.cast(pa.string())))
    num_windows = max(len(words) - width + 1, 0)
    shingles = pc.binary_join_element_wise(
        *(words[k : k + num_windows] for k in range(width)), " "
    )
    in_same_text = text_idx[:num_windows] == text_idx[width - 1 :]

    word_counts = np.bincount(text_idx, minlength=len(texts))
    short_idx = np.flatnonzero((word_counts > 0) & (word_counts < width))
    short_shingles = pc.binary_join(
        pa.LargeListArray.from_arrays(lengths_to_offsets(word_counts), words).take(
            short_idx
        ),
        " ",
    )
    return (
        pa.concat_arrays([shingles.filter(in_same_text), short_shingles]),
        np.concatenate([text_idx[:num_windows][in_same_text], short_idx]),
    )
