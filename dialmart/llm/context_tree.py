"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995).

Each byte is decomposed into eight binary decisions. Each decision, identified by its bit prefix,
has its own tree, whose nodes are the contexts of 0, 1, ... `depth` preceding bytes. A node holds
the Krichevsky-Trofimov (KT) probability of the training bits observed in its context. Its weighted
probability is the mean of its KT probability and the product of its children's weighted
probabilities. Predicting with the resulting posterior mixes the KT estimates of all depths, and
therefore of all prunings of the tree.

KT depends only on counts, so the whole model can be computed from the corpus's n-gram counts. The
trees are partitioned by the last three context bytes, and tasks weight the subtrees independently.
Their parents are aggregated into a table and joined back, with at most 256 children per join key.
Only the top two levels, at most 65,535 nodes, are assembled on the driver.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialmart.llm.arrays import rebatch_by_group
from dialmart.llm.texts import NO_TEXT, flatten_bytes, byte_ngrams
from dialmart.llm.units import UnitSplitter
from dialmart.operators.joins import union_all
from dialmart.scratch import Workspace, materialise

_SUBTREE_DEPTH = 3
# Each n-gram takes eight bytes, and a block's n-grams should fit in the CPU cache.
_BLOCK_BYTES = 1 << 16
_SUM_COLUMNS = ("zeros", "ones", "log_weighted")
_CONTRIBUTION_SCHEMA = (
    "subtree bigint, key bigint, zeros double, ones double, log_weighted double"
)


class _Level(NamedTuple):
    """Nodes at one depth. A key packs the context (most recent byte highest), then the decision."""

    key: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray
    # Posterior probability that this node is a leaf.
    stop: np.ndarray


def byte_grams(depth: int) -> UnitSplitter:
    """Return a splitter that extracts byte n-grams with `depth` bytes of preceding context.

    It emits one n-gram per byte of the lowercased text, plus one for the end marker. At depth 4 a
    subtree has at most 65,536 distinct n-grams, regardless of corpus size. Each additional byte of
    depth multiplies that by 256.
    """
    if not 2 <= depth <= 6:
        raise ValueError("the depth must be from 2 to 6 bytes")
    return UnitSplitter("bigint", partial(_extract_grams, depth=depth), _BLOCK_BYTES)


def compute_context_probabilities(counts: DataFrame, depth: int) -> DataFrame:
    """Compute the log probability of each n-gram's last byte from `byte_grams` counts.

    Returns (unit, seen, log10) rows.
    """
    ngrams = counts.withColumn("subtree", subtree_key(depth))

    def compute_subtree_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "subtree"):
            for _, _, levels in _iter_bit_decisions(batch, depth):
                yield _parent_contributions(levels[-1])

    def compute_parent_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_parent_contributions(_level_from_sums(batch)) for batch in batches)

    def predict(
        batches: Iterator[pa.RecordBatch], top: list[_Level]
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "subtree"):
            ngram_rows, parent_rows = (
                batch.filter(batch[name].is_valid()) for name in ("unit", "key")
            )
            ancestors = [_level_from_sums(parent_rows), *top]
            log10 = sum(
                np.log10(_mixture_probability(key, bit, [*levels, *ancestors]))
                for key, bit, levels in _iter_bit_decisions(ngram_rows, depth)
            )
            yield ngram_rows.select(["unit", "seen"]).append_column(
                "log10", pa.array(log10)
            )

    with Workspace(counts.sparkSession) as workspace:
        roots = workspace.save(
            _partition_by_subtree(ngrams).mapInArrow(
                compute_subtree_weights, _CONTRIBUTION_SCHEMA
            )
        )
        parents = workspace.save(_sum_contributions(roots))
        top = [
            _level_from_sums(
                _sum_contributions(
                    parents.mapInArrow(compute_parent_weights, _CONTRIBUTION_SCHEMA)
                ).toArrow()
            )
        ]
        if depth >= _SUBTREE_DEPTH:
            top.append(_parent_level(top[0]))

        subtree_parents = roots.select("subtree", "key").join(parents, "key")
        predictions = _partition_by_subtree(
            union_all([ngrams, subtree_parents])
        ).mapInArrow(
            partial(predict, top=top), "unit bigint, seen bigint, log10 double"
        )
        return materialise(predictions)


def subtree_key(depth: int) -> Column:
    """Return the partition key of a `unit`: its last three context bytes.

    N-grams with the same key are weighted in the same task.
    """
    context = F.col("unit").bitwiseAND((1 << 8 * depth) - 1)
    return F.shiftright(context, 8 * max(depth - _SUBTREE_DEPTH, 0))


def _partition_by_subtree(df: DataFrame) -> DataFrame:
    return df.repartition("subtree").sortWithinPartitions("subtree")


def _parent_contributions(level: _Level) -> pa.RecordBatch:
    """Return each node's contribution under its parent's `key`, with its context as `subtree`."""
    key, *sums, _ = level
    return pa.record_batch(
        [key >> 8, _parent_key(key), *sums], names=["subtree", "key", *_SUM_COLUMNS]
    )


def _sum_contributions(contributions: DataFrame) -> DataFrame:
    return contributions.groupBy("key").agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )


def _level_from_sums(sums: pa.RecordBatch | pa.Table) -> _Level:
    """Build a level from summed child contributions, deduplicating nodes by key."""
    columns = [sums[name].to_numpy() for name in ("key", *_SUM_COLUMNS)]
    _, unique_idx = np.unique(columns[0], return_index=True)
    return _build_level(*(column[unique_idx] for column in columns))


def _extract_grams(texts: pa.Array, depth: int) -> tuple[pa.Array, np.ndarray]:
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    # The first padding byte after a text marks its end; all `depth` form the next text's context.
    padded = np.insert(data, np.repeat(offsets, depth), NO_TEXT)
    ends = offsets[1:] + depth * np.arange(len(texts))
    ngrams = np.delete(
        byte_ngrams(padded, depth + 1), ends[:, None] + np.arange(1, depth)
    )
    return pa.array(ngrams.view(np.int64)), np.diff(offsets) + 1


def _iter_bit_decisions(
    ngrams: pa.RecordBatch, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray, list[_Level]]]:
    """Yield (leaf keys, bit values, levels from the leaves up) for each of the 8 bit positions."""
    byte, context = np.divmod(ngrams["unit"].to_numpy(), 1 << 8 * depth)
    train_counts = ngrams["trained"].to_numpy()
    for bit_pos in range(8):
        key = context << 8 | (byte | 256) >> (bit_pos + 1)
        bit = byte >> bit_pos & 1
        levels = [_build_level(key, train_counts * (1 - bit), train_counts * bit)]
        for _ in range(depth - _SUBTREE_DEPTH):
            levels.append(_parent_level(levels[-1]))
        yield key, bit, levels


def _mixture_probability(
    key: np.ndarray, bit: np.ndarray, levels: list[_Level]
) -> np.ndarray:
    probability = 0.0
    for level in levels:
        node_idx = np.searchsorted(level.key, key)
        zeros = level.zeros[node_idx]
        ones = level.ones[node_idx]
        stop_prob = level.stop[node_idx]
        kt_estimate = (np.where(bit, ones, zeros) + 0.5) / (zeros + ones + 1)
        probability = stop_prob * kt_estimate + (1 - stop_prob) * probability
        key = _parent_key(key)
    return probability


def _parent_key(key: np.ndarray) -> np.ndarray:
    return key >> 16 << 8 | key & 0xFF


def _parent_level(level: _Level) -> _Level:
    return _build_level(
        _parent_key(level.key), level.zeros, level.ones, level.log_weighted
    )


def _build_level(
    keys: np.ndarray,
    zeros: np.ndarray,
    ones: np.ndarray,
    log_children: np.ndarray | None = None,
) -> _Level:
    """Aggregate by key and compute node weights. Nodes are leaves if `log_children` is None."""
    key, node_idx = np.unique(keys, return_inverse=True)
    zeros = np.bincount(node_idx, zeros)
    ones = np.bincount(node_idx, ones)
    log_kt = (
        _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1)
    )
    log_kt -= math.log(math.pi)
    if log_children is None:
        return _Level(key, zeros, ones, log_kt, np.ones(len(key)))
    log_split = np.bincount(node_idx, log_children)
    stop_prob = np.exp(-np.logaddexp(0, log_split - log_kt))
    return _Level(
        key, zeros, ones, np.logaddexp(log_kt, log_split) - math.log(2), stop_prob
    )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct, inverse = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(value) for value in distinct.tolist()])[inverse]
