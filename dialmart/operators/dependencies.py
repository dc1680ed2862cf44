"""Longest and shortest paths in a dependency graph of (node, target) edges, by pointer jumping.

Both keep one row per edge: its `target`, the `hops` to it, and the best path `length` through it
so far. Each iteration updates an edge from its target. If the target has one successor, the edge
jumps to it; if it has none, the edge is closed. Chains therefore halve in every iteration. A
resolved node with no incoming edges leaves the working set and is not written again.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialmart.operators.joins import lacking_match, lookup_join, union_all
from dialmart.scratch import Workspace, materialise

# Hop counts double indefinitely in a cycle. This cap is far above any real path length.
_MAX_HOPS = 2**40
_PATH_COLUMNS = ("node", "target", "hops", "length")


def compute_dependency_depths(edges: DataFrame) -> DataFrame:
    """Return (node, depth) for each source node, where depth is 1 + its deepest target's depth.

    A target with no outgoing edges has depth 0. Depth is null for nodes that are in or depend on a
    cycle: if an iteration closes no edge, every remaining open edge leads to a cycle.
    """
    paths = edges.withColumns({"hops": F.lit(1), "length": F.lit(1)})
    is_newly_closed = F.col("target").isNotNull() & F.col("next_target").isNull()
    nodes = _iterate_until_converged(
        paths, F.max, F.greatest, is_newly_closed, lambda _: F.lit(False)
    )
    return nodes.select(
        "node", F.when(F.col("onward").isNull(), F.col("best")).alias("depth")
    )


def compute_hops_to_null_target(edges: DataFrame) -> DataFrame:
    """Return each source `node` with the fewest `hops` to a null target, or null if unreachable."""
    paths = edges.withColumns(
        {"hops": F.lit(1), "length": F.when(F.col("target").isNull(), 1)}
    )
    is_shorter = ~F.col("length").eqNullSafe(F.col("next_length"))
    # By iteration n, all paths of up to n edges have been explored.
    nodes = _iterate_until_converged(
        paths, F.min, F.least, is_shorter, lambda iteration: F.col("best") <= iteration
    )
    return nodes.select("node", F.col("best").alias("hops"))


def _iterate_until_converged(
    paths: DataFrame,
    agg_func: Callable,
    combine_func: Callable,
    has_progressed: Column,
    is_optimal: Callable[[int], Column],
) -> DataFrame:
    """Iterate until no edge satisfies `has_progressed`, and return the final state of each node."""
    hops = F.col("hops")
    target_branches = F.col("branches").eqNullSafe(True) & F.isnotnull("onward")
    extended_hops = F.least(hops + F.zeroifnull("onward_hops"), F.lit(_MAX_HOPS))
    updates = {
        "next_target": F.when(target_branches, F.col("target")).otherwise(
            F.col("onward")
        ),
        "next_hops": F.when(target_branches, hops).otherwise(extended_hops),
        "next_length": combine_func("length", hops + F.col("best")),
    }
    is_final = F.col("onward").isNull()
    with Workspace(paths.sparkSession) as workspace:
        paths, resolved_parts = workspace.save(paths), []
        for iteration in count(1):
            open_target = F.when(
                ~is_optimal(iteration).eqNullSafe(True), F.col("onward")
            )
            nodes = _aggregate_per_node(paths, agg_func).withColumn(
                "onward", open_target
            )
            optimal_nodes = nodes.filter(is_optimal(iteration))
            open_edges = lacking_match(
                paths.filter("target IS NOT NULL"), optimal_nodes, ["node"]
            )
            updated_paths = (
                lookup_join(
                    open_edges, nodes.withColumnRenamed("node", "target"), ["target"]
                )
                .withColumns(updates)
                .select("node", *updates, has_progressed, F.lit(0))
                .toDF(*_PATH_COLUMNS, "progressed", "settled")
            )
            closed_paths = nodes.filter(is_final | F.col("has_closed")).select(
                "node",
                F.col("best").alias("length"),
                (is_final & ~F.col("is_wanted")).cast("int").alias("settled"),
            )
            previous_paths = paths
            paths, resolved = workspace.save_parts(
                union_all([updated_paths, closed_paths]), "settled", (0, 1)
            )
            workspace.release(previous_paths)
            resolved_parts.append(resolved)
            if paths.filter("progressed").isEmpty():
                return materialise(
                    _aggregate_per_node(union_all([paths, *resolved_parts]), agg_func)
                )


def _aggregate_per_node(paths: DataFrame, agg_func: Callable) -> DataFrame:
    """Aggregate the paths of each source node, and flag whether it has an incoming edge."""
    is_open = F.col("target").isNotNull()
    is_source = F.col("is_own")
    target_nodes = paths.filter(is_open).selectExpr("target AS node", "false AS is_own")
    return (
        union_all([paths.withColumn("is_own", F.lit(True)), target_nodes])
        .groupBy("node")
        .agg(
            agg_func("length").alias("best"),
            F.max("target").alias("onward"),
            agg_func(F.when(is_open, F.col("hops"))).alias("onward_hops"),
            (F.min("target") != F.max("target")).alias("branches"),
            F.bool_or(is_source & ~is_open).alias("has_closed"),
            F.bool_or(~is_source).alias("is_wanted"),
        )
        .filter(F.col("has_closed") | F.isnotnull("onward"))
    )
