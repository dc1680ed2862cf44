"""Derive insert order and cascading rejections from the record-level foreign key graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialmart.constraints.checks import digest
from dialmart.constraints.declarations import FOREIGN_KEY, Tables
from dialmart.operators.dependencies import (
    compute_dependency_depths,
    compute_hops_to_null_target,
)
from dialmart.operators.joins import lookup_join
from dialmart.scratch import materialise

_RECORD_KEY = ["table_name", "key"]


def compute_insert_waves(staged: Tables) -> DataFrame:
    """Assign each distinct key an insert wave that follows those of all the records it references.

    A record that is part of a foreign key cycle, or depends on one, has no wave and is marked
    `blocked`. Rows with a null key and dangling foreign keys are ignored.
    """
    digest_df = assign_node_ids(
        digest(staged, {FOREIGN_KEY}).filter(F.col("key").isNotNull())
    )
    nodes_df = materialise(
        digest_df.groupBy(*_RECORD_KEY).agg(F.min("node").alias("node"))
    )
    references_df = _foreign_key_edges(
        lookup_join(digest_df.drop("node"), nodes_df, _RECORD_KEY, "inner")
    )
    edges_df = lookup_join(
        references_df,
        nodes_df.withColumnRenamed("node", "target"),
        _RECORD_KEY,
        "inner",
    )

    depths_df = compute_dependency_depths(edges_df.select("node", "target"))
    is_blocked = F.col("blocked").eqNullSafe(True)
    return nodes_df.join(
        depths_df.withColumn("blocked", F.isnull("depth")), "node", "left"
    ).select(
        "table_name",
        F.col("key").alias("row_id"),
        F.when(~is_blocked, F.zeroifnull("depth")).cast("int").alias("wave"),
        is_blocked.alias("blocked"),
    )


def compute_orphan_depths(
    nodes_df: DataFrame, stored_df: DataFrame | None
) -> DataFrame:
    """Return (node, hops): 1 for a row with a missing parent, 2 for its children, and so on.

    `nodes_df` is a digest with unique keys and node ids from `assign_node_ids`. References to
    parents in `stored_df` are always valid.
    """
    references_df = _foreign_key_edges(nodes_df)
    if stored_df is not None:
        references_df = lookup_join(
            references_df, stored_df.select(*_RECORD_KEY), _RECORD_KEY, "left_anti"
        )
    edges_df = lookup_join(
        references_df,
        nodes_df.select(*_RECORD_KEY, F.col("node").alias("target")),
        _RECORD_KEY,
    )
    return compute_hops_to_null_target(edges_df.select("node", "target"))


def assign_node_ids(df: DataFrame) -> DataFrame:
    """Add a unique `node` id to each row and materialise the result to keep the ids stable."""
    return materialise(df.withColumn("node", F.monotonically_increasing_id()))


def _foreign_key_edges(nodes_df: DataFrame) -> DataFrame:
    """Return the node, parent table and parent key of every non-null foreign key reference."""
    references_df = nodes_df.select("node", F.inline("links")).filter(
        F.col("value").isNotNull()
    )
    return references_df.select("node", "parent", "value").toDF("node", *_RECORD_KEY)
