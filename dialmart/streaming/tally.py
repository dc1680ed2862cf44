"""Persistent counters that streaming jobs increment and decrement."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dialmart.operators.joins import union_all
from dialmart.scratch import checkpoint
from dialmart.sources.partitioned import PartitionSpec, PartitionedTable
from dialmart.sources.schemas import BIGINT, build_schema
from dialmart.sources.warehouse import Warehouse


class IdempotentCounter:
    """Per-key counts. Each row records its last batch ID, so no batch is applied twice."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        key_schema: StructType,
        counts: Sequence[str],
        layout: PartitionSpec,
    ):
        self._keys = key_schema.names
        self._counts = counts
        schema = build_schema(
            key_schema, **dict.fromkeys([*counts, "batch_id"], BIGINT)
        )
        self._table = PartitionedTable(warehouse, name, schema, layout)

    def read(self) -> DataFrame:
        """Return all counts, including those decremented to 0."""
        return self._table.read().drop("batch_id")

    def move(self, added: DataFrame, retracted: DataFrame, batch_id: int) -> None:
        """Add the counts of the `added` rows and subtract the `retracted` rows they replace.

        Call this before writing the new rows. A replayed batch then produces either the same
        delta, which is skipped, or no delta.
        """
        negated = retracted.withColumns({name: -F.col(name) for name in self._counts})
        sums = [F.sum(name).alias(name) for name in self._counts]
        deltas = checkpoint(added.unionByName(negated).groupBy(*self._keys).agg(*sums))

        is_delta = F.col("batch_id").isNull()
        needs_update = F.bool_or(is_delta) & ~F.max("batch_id").eqNullSafe(batch_id)
        updated = (
            union_all([deltas, self._table.read_beside(deltas)])
            .groupBy(*self._keys)
            .agg(*sums, needs_update.alias("is_due"))
            .filter("is_due")
        )
        self._table.upsert(updated.withColumn("batch_id", F.lit(batch_id)), self._keys)
