"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
iteration ranks nodes by a new hash and maps every node to the lowest-ranked in its neighbourhood.
This removes at least a quarter of the linked nodes on average and never adds an edge, so even
the longest chain needs only O(log n) iterations. Here the neighbourhood is extended to the node's
whole component within a chunk of edges, which usually removes far more.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialmart.operators.joins import lookup_join
from dialmart.scratch import Workspace, checkpoint, materialise


def find_clusters(
    members: DataFrame,
    node_col: str,
    group_cols: Sequence[str],
    batches_per_chunk: int = 50,
) -> DataFrame:
    """Cluster nodes that share a group, directly or transitively.

    Returns every distinct `node_col` value with `cluster_id`, the minimum node in its cluster, and
    `cluster_size`. Nodes are strings or integers. Each is linked only to the minimum node in its
    group, so a group never produces more edges than it has members. A task holds
    `batches_per_chunk` Arrow batches of edges in memory at a time.
    """
    members = checkpoint(
        members.select(*group_cols, F.col(node_col).alias("node")).distinct()
    )
    min_nodes = members.groupBy(*group_cols).agg(F.min("node").alias("other"))
    edges = lookup_join(members, min_nodes, group_cols, "inner").select("node", "other")

    nodes = members.select("node").distinct()
    roots = find_component_roots(edges, batches_per_chunk)
    node_roots = checkpoint(
        nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    )
    clusters = node_roots.groupBy("root").agg(
        F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return (
        lookup_join(node_roots, clusters, ["root"], "inner")
        .drop("root")
        .withColumnRenamed("node", node_col)
    )


def find_component_roots(edges: DataFrame, batches_per_chunk: int = 50) -> DataFrame:
    """Return (node, root) for each node that an edge (node, other) links to a different node.

    Two nodes have the same root if and only if they are connected.
    """
    spark = edges.sparkSession
    batch_size = int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"))
    with Workspace(spark) as workspace:
        root_mappings = []
        edges = workspace.save(_normalize_edges(edges))
        for seed in count():
            num_chunks = math.ceil(
                edges.count() / (batches_per_chunk * max(batch_size, 1))
            )
            if not num_chunks:
                break
            mapping = workspace.save(
                _find_local_roots(edges.coalesce(num_chunks), seed, batches_per_chunk)
            )
            root_mappings.append(mapping)
            contracted = _normalize_edges(
                _replace_with_roots(
                    _replace_with_roots(edges, "node", mapping), "other", mapping
                )
            )
            edges, previous_edges = workspace.save(contracted), edges
            workspace.release(previous_edges)

        roots = root_mappings.pop() if root_mappings else edges.toDF("node", "root")
        for mapping in reversed(root_mappings):
            roots = _replace_with_roots(mapping, "root", roots)
        return materialise(roots)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = (
        F.least("node", "other").alias("node"),
        F.greatest("node", "other").alias("other"),
    )
    return edges.filter(F.col("node") != F.col("other")).select(*endpoints).distinct()


def _replace_with_roots(df: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    """Replace each node in `node_col` with its root, if it has one."""
    joined = lookup_join(df, roots.toDF(node_col, "_root"), [node_col])
    return joined.withColumn(node_col, F.coalesce("_root", node_col)).drop("_root")


def _find_local_roots(edges: DataFrame, seed: int, batches_per_chunk: int) -> DataFrame:
    """Return (node, root), where root is the lowest-ranked node connected to it in any chunk."""

    # Nested so that Spark serializes it by value and executors do not need this package installed.
    def find_chunk_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        while chunk_batches := list(islice(batches, batches_per_chunk)):
            chunk = pa.Table.from_batches(chunk_batches)
            endpoints = pa.concat_arrays(
                chunk[0].chunks + chunk[1].chunks
            ).dictionary_encode()
            nodes = endpoints.dictionary
            codes = endpoints.indices.to_numpy()
            rank = np.empty(len(nodes), np.int64)
            rank[codes] = np.concatenate([chunk[2].to_numpy(), chunk[3].to_numpy()])
            rank_order = np.argsort(rank)
            left, right = np.split(np.argsort(rank_order)[codes], 2)

            root = np.arange(len(nodes))
            while (left != right).any():
                np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
                while (root[root] != root).any():
                    root = root[root]
                left, right = root[left], root[right]

            root_codes = rank_order[root]
            columns = [
                nodes.take(rank_order),
                nodes.take(root_codes),
                pa.array(rank[root_codes]),
            ]
            yield pa.record_batch(columns, names=["node", "root", "rank"])

    node_type = edges.schema["node"].dataType.simpleString()
    ranks = (
        F.xxhash64(F.lit(seed), endpoint).alias(f"{endpoint}_rank")
        for endpoint in ("node", "other")
    )
    candidate_roots = edges.select("node", "other", *ranks).mapInArrow(
        find_chunk_roots, f"node {node_type}, root {node_type}, rank bigint"
    )
    return candidate_roots.groupBy("node").agg(F.min_by("root", "rank").alias("root"))
