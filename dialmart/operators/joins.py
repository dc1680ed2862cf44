"""Joins structured so that adaptive query execution (AQE) can split skewed keys across tasks.

Spark splits a skewed partition on either side of an inner join, but only on the left of a left,
semi or anti join, and only when both sides come directly from a shuffle. Nothing here forces a
broadcast: Spark picks one when a side is under its size threshold.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from dialmart.functions.conditions import all_not_null

_SALTS_PER_TASK = 8


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join `rows`, whose keys may be skewed, to a `lookup_df` with one row per key.

    The join condition is null-safe even when `nulls_match` is false. With plain equality, a
    just-aggregated `lookup_df` would keep its partitioning, and AQE could not split the join.
    """
    if not nulls_match:
        lookup_df = lookup_df.filter(all_not_null(*keys))
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(
        lookup_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def having_match(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs in `others` (semi join). Both sides may be skewed."""
    return lookup_join(rows, others.select(*keys).distinct(), keys, "left_semi")


def lacking_match(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key contains a null or does not occur in `others` (anti join)."""
    return lookup_join(rows, others.select(*keys).distinct(), keys, "left_anti")


def with_children(
    parents: DataFrame, children: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join `parents` to `children`, where one parent may have most of the children."""
    # Either side can compress so well that Spark would underestimate its size and broadcast it.
    parents = parents.hint("merge")
    children = children.hint("merge")
    unmatched_parents = lacking_match(parents, children, keys)
    return union_all([parents.join(children, list(keys)), unmatched_parents])


def salted_left_join(
    parents: DataFrame,
    children: DataFrame,
    keys: Sequence[str],
    hot_keys: Sequence[Row],
    salt_cols: Sequence[str] = (),
) -> DataFrame:
    """Left join `parents` to `children` in one sort-merge join, salting `hot_keys` across tasks.

    Every hot key must have a child. Its parents are replicated for every salt, and unmatched
    replicas are dropped. A child's salt is a hash of its input partition id and `salt_cols`, so
    identical rows are also distributed and a retried task assigns the same salts.
    """
    # Children can compress so well that Spark would underestimate their size and broadcast them.
    if not hot_keys:
        return parents.join(children.hint("merge"), list(keys), "left")

    key_schema = parents.select(*keys).schema
    hot_key_structs = [
        F.struct(*(F.lit(row[key]) for key in keys)).cast(key_schema)
        for row in hot_keys
    ]
    is_hot = all_not_null(*keys) & F.struct(*keys).isin(hot_key_structs)
    num_partitions = int(parents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = F.when(is_hot, _SALTS_PER_TASK * num_partitions).otherwise(1)

    replicated_parents = parents.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    salt = F.pmod(F.hash(F.spark_partition_id(), *salt_cols), num_salts)
    salted_children = children.filter(all_not_null(*keys)).withColumns(
        {"_lane": salt, "_met": F.lit(True)}
    )
    joined = replicated_parents.join(
        salted_children.hint("merge"), [*keys, "_lane"], "left"
    )
    return joined.filter(F.col("_met") | ~is_hot).drop("_lane", "_met")


def with_attributes(
    base: DataFrame, attributes: Iterable[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Return one row per key of `base`, with the `attributes` columns added as if by left joins.

    If a key has several rows, each column takes its minimum non-null value. A single aggregation
    over the union needs one shuffle for any number of DataFrames, and partial aggregation reduces
    hot keys before that shuffle. Null keys match each other.
    """
    combined = union_all([base.withColumn("_in_base", F.lit(True)), *attributes])
    min_exprs = (
        F.min(name).alias(name) for name in combined.columns if name not in keys
    )
    return combined.groupBy(*keys).agg(*min_exprs).filter("_in_base").drop("_in_base")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda rows, df: rows.unionByName(df, allowMissingColumns=True), dfs)
