"""Near-duplicate vector detection by collision counting (Huang et al., "Query-aware LSH", 2015).

Vectors are projected onto many random directions, and each projection is sorted. Two vectors
collide in a projection if one lies in a window centred on the other. Cosine similarity is computed
only for pairs that reach a minimum collision count, calibrated so that a pair exactly at the
similarity threshold passes with a given probability.

To avoid work that is quadratic in a label's size, a large label is first hashed into buckets
(`cells`) in several hash tables (`deal`), using the signs of additional projections. Collisions are
then counted within each bucket. A bucket that is still large, e.g. because of many near-duplicates,
is split into tiles. Tiles emit only link counts and a spanning forest: pairs are never written out.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialmart.operators.components import find_component_roots
from dialmart.operators.joins import lookup_join
from dialmart.scratch import checkpoint, materialise

_PAIR_BATCH_SIZE = 8192


@dataclass(frozen=True)
class CosineLSH:
    """Locality-sensitive hashing for cosine similarity.

    Finds a pair at `threshold` with probability `recall`, and more similar pairs with higher
    probability.
    """

    threshold: float = 0.93
    recall: float = 0.99
    lines: int = 32
    cell_size: int = 512
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")

    @property
    def half_window(self) -> float:
        """Window half-width: 1.5 standard deviations of a pair's projected gap at the threshold."""
        return 1.5 * math.sqrt(2 - 2 * self.threshold)

    @property
    def min_collisions(self) -> int:
        """The highest collision cutoff with a false negative rate of at most (1 - recall) / 2."""
        p = math.erf(self.half_window / math.sqrt(4 - 4 * self.threshold))
        binomial_pmf = [
            math.comb(self.lines, count) * p**count * (1 - p) ** (self.lines - count)
            for count in range(self.lines)
        ]
        return int(
            np.searchsorted(np.cumsum(binomial_pmf), (1 - self.recall) / 2, "right")
        )

    def cells(self, vectors: np.ndarray, group_size: int) -> np.ndarray:
        """Return each vector's bucket in every hash table.

        Uses enough tables to limit this stage's false negative rate to (1 - recall) / 2.
        """
        n_bits = max(math.ceil(math.log2(group_size / self.cell_size)), 0)
        p_same_bucket = (1 - math.acos(self.threshold) / math.pi) ** n_bits
        n_tables = (
            math.ceil(math.log((1 - self.recall) / 2) / math.log1p(-p_same_bucket))
            if n_bits
            else 1
        )
        sign_bits = (
            vectors @ self._directions(1, vectors.shape[1], n_tables * n_bits) > 0
        )
        return sign_bits.reshape(len(vectors), n_tables, n_bits) @ (
            1 << np.arange(n_bits)
        )

    def collisions(self, queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Count the projections in which each pair collides, as a queries-by-targets matrix."""
        directions = self._directions(0, queries.shape[1], self.lines)
        counts = np.zeros((len(queries), len(targets)), np.uint16)
        for centres, points in zip(
            (_l2_normalize(queries) @ directions).T,
            (_l2_normalize(targets) @ directions).T,
        ):
            order = np.argsort(points)
            rank = np.argsort(order).astype(np.int32)
            start = np.searchsorted(points[order], centres - self.half_window, "left")
            end = np.searchsorted(points[order], centres + self.half_window, "right")
            counts += (rank >= np.int32(start)[:, None]) & (
                rank < np.int32(end)[:, None]
            )
        return counts

    def verified(
        self, queries: np.ndarray, targets: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of candidate pairs whose cosine similarity meets the threshold."""
        left, right = np.nonzero(candidates)
        dot_products = np.empty(len(left))
        for start in range(0, len(left), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            dot_products[batch] = np.einsum(
                "ij,ij->i", queries[left[batch]], targets[right[batch]]
            )
        norms = (
            np.linalg.norm(queries, axis=1)[left]
            * np.linalg.norm(targets, axis=1)[right]
        )
        is_match = dot_products / norms >= self.threshold
        return left[is_match], right[is_match]

    def _directions(self, stream_id: int, dimensions: int, count: int) -> np.ndarray:
        return (
            np.random.default_rng([self.seed, stream_id])
            .standard_normal((count, dimensions))
            .T
        )


def cluster_embeddings(vectors: DataFrame, lsh: CosineLSH = CosineLSH()) -> DataFrame:
    """Cluster (vec_id, embedding, label) rows into connected components of near-duplicates.

    Returns `vec_id`, `n_links`, `component_id` and `kept` for each input row. Two rows are linked
    if they have the same label and `lsh` finds their cosine similarity, in double precision, at or
    above its threshold. `component_id` is the smallest ID in the component, and that row is kept.

    A row has no links if its label is null, or if its vector is null, empty, all zeros or contains
    a null or non-finite element. Vectors of different lengths are never linked. Duplicate rows are
    linked to each other. A row with a null ID can be linked but is never kept. Other columns are
    ignored. Empty input produces an empty result.
    """
    df = vectors.select("vec_id", "label", "embedding")
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_valid = (
        F.col("label").isNotNull() & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    grouped = df.filter(is_valid).groupBy("label", "embedding")
    points = checkpoint(
        grouped.agg(
            F.min("vec_id").alias("first"), F.count("*").alias("copies")
        ).withColumn("node", F.monotonically_increasing_id())
    )

    edges = checkpoint(
        _search_tiles(_assign_tiles(_assign_cells(points, lsh), lsh), lsh)
    )
    roots = find_component_roots(edges.select("node", "other"))
    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    with_roots = points.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    min_ids = with_roots.groupBy("root").agg(F.min("first").alias("leader"))
    clustered = lookup_join(
        with_roots.join(degrees, "node", "left"), min_ids, ["root"], "inner"
    )

    component_id = F.coalesce("leader", "vec_id")
    return lookup_join(df, clustered, ["label", "embedding"]).select(
        "vec_id",
        (F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        (F.col("vec_id") == component_id).eqNullSafe(True).alias("kept"),
    )


def _assign_cells(points: DataFrame, lsh: CosineLSH) -> DataFrame:
    """Add `dimensions` and LSH buckets (`cells`), dropping singleton (label, dimensions) groups."""

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shapes = np.column_stack(
                [batch[n].to_numpy() for n in ("dimensions", "count")]
            )
            for shape in np.unique(shapes, axis=0):
                group = batch.filter((shapes == shape).all(axis=1))
                buckets = lsh.cells(_rescale(_to_matrix(group["embedding"])), shape[1])
                yield group.append_column(
                    "cells", pa.array(buckets.tolist(), pa.list_(pa.int64()))
                )

    points = points.drop("first").withColumn("dimensions", F.size("embedding"))
    group_keys = ["label", "dimensions"]
    group_sizes = materialise(points.groupBy(*group_keys).count().filter("count > 1"))
    with_counts = lookup_join(points, group_sizes, group_keys, "inner")
    return checkpoint(
        with_counts.mapInArrow(
            assign_buckets, f"{with_counts.schema.toDDL()}, cells array<bigint>"
        )
    )


def _assign_tiles(points: DataFrame, lsh: CosineLSH) -> DataFrame:
    """Explode to one row per point, hash table and tile.

    Tile (low, high) compares blocks `low` and `high` of a bucket.
    """
    bucket_keys = ["label", "dimensions", "deal", "cell"]
    exploded = points.drop("count").select(
        "*", F.posexplode("cells").alias("deal", "cell")
    )
    block_size = 2 * lsh.cell_size
    # Materialise so Spark knows its size and can broadcast it if small, avoiding a vector shuffle.
    large_buckets = materialise(
        exploded.groupBy(*bucket_keys).count().filter(F.col("count") > block_size)
    )
    with_counts = lookup_join(exploded, large_buckets, bucket_keys)
    n_blocks = F.ceil(F.coalesce("count", F.lit(1)) / block_size)
    with_blocks = with_counts.withColumn("block", F.pmod(F.xxhash64("node"), n_blocks))
    block_pairs = with_blocks.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_blocks - 1))
    )
    tile_columns = {
        "low": F.least("block", "partner"),
        "high": F.greatest("block", "partner"),
    }
    return block_pairs.withColumns(tile_columns).drop("count", "partner")


def _search_tiles(tiles: DataFrame, lsh: CosineLSH) -> DataFrame:
    """Find similar pairs in each tile and return (node, links, other) rows.

    `links` counts the rows linked to the node in that tile, and `other` is the root of its
    connected component within the tile.
    """

    def search_tile(tile: pa.Table) -> pa.Table:
        table_idx, low, high = (
            tile[name][0].as_py() for name in ("deal", "low", "high")
        )
        nodes, copies, block = (
            tile[name].to_numpy() for name in ("node", "copies", "block")
        )
        vectors = _rescale(_to_matrix(tile["embedding"]))
        buckets = _to_matrix(tile["cells"])
        queries = np.flatnonzero(block == low)
        targets = np.flatnonzero(block == high)

        candidates = (
            lsh.collisions(vectors[queries], vectors[targets]) >= lsh.min_collisions
        )
        if low == high:
            candidates = np.triu(candidates, 1)
        # Count each pair only in the first hash table where it shares a bucket.
        for prev_buckets in buckets.T[:table_idx]:
            candidates &= prev_buckets[queries, None] != prev_buckets[targets]
        left, right = lsh.verified(vectors[queries], vectors[targets], candidates)
        left, right = queries[left], targets[right]

        links = np.bincount(
            np.append(left, right), copies[np.append(right, left)], len(nodes)
        )
        roots = nodes[_connected_components(len(nodes), left, right)]
        edges = pa.table({"node": nodes, "links": np.int64(links), "other": roots})
        return edges.filter(links > 0)

    by_tile = tiles.groupBy("label", "dimensions", "deal", "cell", "low", "high")
    return by_tile.applyInArrow(search_tile, "node bigint, links bigint, other bigint")


def _connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    parent = np.arange(n_nodes)
    while (left != right).any():
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        left, right = parent[left], parent[right]
    return parent


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each vector's largest magnitude to near 1 to avoid overflow.

    The scale factor is a power of two, so the scaling is exact.
    """
    _, exponent = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors.astype(np.float64), -exponent)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
