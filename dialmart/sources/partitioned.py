"""Partitioned tables that are updated incrementally by rewriting only the affected partitions."""

import math
from collections.abc import Iterable, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dialmart.functions.conditions import any_of
from dialmart.functions.dates import DAY, day_id, bucket_start
from dialmart.functions.numbers import MISSING_INTEGER, floor_div
from dialmart.operators.joins import lookup_join, union_all
from dialmart.scratch import checkpoint
from dialmart.sources.schemas import BIGINT, build_schema
from dialmart.sources.staging import StagedChange
from dialmart.sources.warehouse import Warehouse

_MAX_ID_PARTITIONS = 65_536


class PartitionSpec(NamedTuple):
    """A partition column, and the non-null integer that a row's other columns give it.

    Lists of partitions are collected, so a layout must have few values by construction.
    """

    column: str
    value: Column

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the sorted, distinct partition values of `df`."""
        return sorted(df.agg(F.collect_set(self.value)).first()[0])

    def within(self, partitions: Iterable[int]) -> Column:
        """Build a partition pruning filter that selects the given partitions."""
        return F.col(self.column).isin(list(partitions))

    def arranged(self, df: DataFrame) -> DataFrame:
        """Add the partition column and rebalance on it to avoid small files and skewed writes."""
        return df.withColumn(self.column, self.value).hint("rebalance", self.column)


def partition_by_day(timestamp: Column | str) -> PartitionSpec:
    """Partition by the UTC day of a timestamp, with a separate partition for nulls."""
    return PartitionSpec("day_id", day_id(timestamp))


def partition_by_month(day: Column) -> PartitionSpec:
    """Partition by the month of a yyyyMMdd day key, for tables with low daily volume."""
    return PartitionSpec("month_id", floor_div(day, 100))


def partition_by_id_range(column: str, width: int) -> PartitionSpec:
    """Partition by ranges of `width` IDs.

    When IDs increase over time, recent rows land in a few partitions; hashing would touch them all.
    Ranges wrap around after 65,536 (179 years at one range per day) to cap the partition count.
    """
    return PartitionSpec(
        "id_range", F.pmod(F.floor(F.col(column) / width), _MAX_ID_PARTITIONS)
    )


def build_range_filter(
    df: DataFrame, column: str, layout: PartitionSpec, ranges: int = 16
) -> Column:
    """Build a filter of at most `ranges` ranges covering all values of a numeric column in `df`.

    Unlike a join, it is pushed down to another table's Parquet scan and skips whole row groups.
    """
    bounds = df.groupBy(layout.value).agg(F.min(column), F.max(column)).collect()
    bounds = sorted((low, high) for _, low, high in bounds if low is not None)
    if not all(math.isfinite(bound) for interval in bounds for bound in interval):
        return F.lit(True)
    return any_of(
        F.col(column).between(*interval)
        for interval in _merge_closest_ranges(bounds, ranges)
    )


def build_day_filter(
    timestamp_column: str, days: Sequence[int], ranges: int = 16
) -> Column:
    """Build a filter for timestamps on the given days that supports predicate pushdown."""

    def get_day_start(day: int, offset_days: int) -> Column:
        date = F.make_date(*map(F.lit, (day // 10000, day // 100 % 100, day % 100)))
        return bucket_start(F.unix_date(date) + offset_days, DAY)

    ts = F.col(timestamp_column)
    day_ranges = sorted((day, day) for day in days if day != MISSING_INTEGER)
    merged_ranges = _merge_closest_ranges(day_ranges, ranges)
    range_filters = [
        (ts >= get_day_start(first, 0)) & (ts < get_day_start(last, 1))
        for first, last in merged_ranges
    ]
    null_filters = [ts.isNull()] if MISSING_INTEGER in days else []
    return any_of([*range_filters, *null_filters]) & day_id(timestamp_column).isin(
        list(days)
    )


def _merge_closest_ranges(bounds: Sequence[tuple], ranges: int) -> list[tuple]:
    """Merge sorted (low, high) pairs into at most `ranges` ranges, preserving the widest gaps."""
    running_max = list(accumulate((high for _, high in bounds), max))
    indices_by_gap = sorted(
        range(1, len(bounds)), key=lambda i: running_max[i - 1] - bounds[i][0]
    )
    split_points = sorted({0, *indices_by_gap[: ranges - 1], len(bounds)})
    return [
        (bounds[start][0], running_max[end - 1])
        for start, end in pairwise(split_points)
    ]


class PartitionedTable:
    """A warehouse table with a derived partition column. Assumes a single writer."""

    def __init__(
        self, warehouse: Warehouse, name: str, schema: StructType, layout: PartitionSpec
    ):
        self.name = name
        self.schema = schema
        self.layout = layout
        self._spark = warehouse.spark
        self._table = warehouse.table(
            name, build_schema(schema, **{layout.column: BIGINT}), [layout.column]
        )
        self._rewrite = StagedChange(warehouse, name, self._publish)
        self._rewrite.finish()

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the given partitions (all by default), dropping the partition column."""
        df = self._table.read()
        if partitions is not None:
            df = df.filter(self.layout.within(partitions))
        return df.drop(self.layout.column)

    def read_beside(self, df: DataFrame) -> DataFrame:
        """Read the existing rows in the partitions that `df` maps to."""
        return self.read(self.layout.partitions_of(df) if self.partitions() else [])

    def partitions(self) -> list[int]:
        """Return the table's existing partition values, sorted."""
        partition_rows = self._spark.sql(
            f"SHOW PARTITIONS {self._table.qualified}"
        ).collect()
        return sorted(int(row.partition.split("=")[1]) for row in partition_rows)

    def partition_sizes(self, name: str) -> DataFrame:
        """Return the row count of each partition in a column called `name`."""
        return (
            self._table.read().groupBy(self.layout.column).agg(F.count("*").alias(name))
        )

    def append_unseen(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append rows whose key is not already in their partition. `df` must be deduplicated."""
        new_df = df.join(self.read_beside(df), list(keys), "left_anti")
        self._table.insert(self.layout.arranged(new_df.select(*self.schema.names)))

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, which must be recomputable after a failure."""
        self._table.overwrite(self.layout.arranged(df.select(*self.schema.names)))

    def overwrite_arranged(self, df: DataFrame) -> None:
        """Like `overwrite`, for data that already has the partition column and needs no shuffle."""
        self._table.overwrite(df)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], retired: DataFrame | None = None
    ) -> None:
        """Upsert `df` on `keys` and delete the `retired` rows.

        If a row moves to another partition, its old version must be in `retired`. A partition's
        unchanged rows have no other copy, so the write is staged to make it all-or-nothing.
        """
        if not self.partitions():
            self._rewrite.apply({"rows": df.select(*self.schema.names)}, partitions=[])
            return
        changes_df = df.select(*self.schema.names, F.lit(True).alias("_stays"))
        if retired is not None:
            changes_df = union_all([changes_df, retired.select(*self.schema.names)])
        changes_df = checkpoint(changes_df)
        affected_partitions = self.layout.partitions_of(changes_df)
        if affected_partitions:
            changed_keys_df = changes_df.select(*keys).distinct()
            unchanged_df = lookup_join(
                self.read(affected_partitions),
                changed_keys_df,
                keys,
                "left_anti",
                nulls_match=True,
            )
            merged_df = unchanged_df.unionByName(
                changes_df.filter("_stays").drop("_stays")
            )
            self._rewrite.apply({"rows": merged_df}, partitions=affected_partitions)

    def _publish(self, rows: DataFrame, partitions: Sequence[int]) -> None:
        self.overwrite(rows)
        written_partitions = self.layout.partitions_of(rows) if partitions else []
        nulls = ", ".join("NULL" for _ in self.schema)
        for stale_partition in set(partitions) - set(written_partitions):
            self._spark.sql(
                f"INSERT OVERWRITE {self._table.qualified} "
                f"PARTITION ({self.layout.column} = {stale_partition}) SELECT {nulls} WHERE false"
            )
