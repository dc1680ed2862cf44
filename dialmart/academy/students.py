"""Maintain the current record for each student from full and partial updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialmart.academy.tables import STUDENTS
from dialmart.constraints.declarations import omitted_sql
from dialmart.operators.joins import lookup_join, union_all
from dialmart.sources.partitioned import PartitionedTable, partition_by_id_range
from dialmart.sources.schemas import BIGINT, build_schema
from dialmart.sources.warehouse import Warehouse

CURRENT_STUDENT_SCHEMA = build_schema(
    STUDENTS.schema, submissions=BIGINT, last_stage_id=BIGINT
)


class StudentStore:
    """Current student records, with a separate table for staged rows that have a null id."""

    def __init__(self, warehouse: Warehouse, ids_per_partition: int = 100_000):
        partition_spec = partition_by_id_range(STUDENTS.key, ids_per_partition)
        self.students = PartitionedTable(
            warehouse, "current_students", CURRENT_STUDENT_SCHEMA, partition_spec
        )
        self.without_id = warehouse.table("students_without_id", STUDENTS.staged_schema)

    def upsert(self, batch: DataFrame) -> None:
        """Upsert the next batch of staged rows. The operation is idempotent."""
        has_id = F.col(STUDENTS.key).isNotNull()
        new_rows_without_id = batch.filter(~has_id).join(
            self.without_id.read(), "stage_id", "left_anti"
        )
        self.without_id.insert(
            new_rows_without_id.select(*STUDENTS.staged_schema.names)
        )

        rows_with_id = batch.filter(has_id)
        existing = self.students.read_beside(rows_with_id)
        self.students.upsert(
            merge_student_changes(existing, rows_with_id), [STUDENTS.key]
        )


def merge_student_changes(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the merged records of the students that a batch inserts or updates.

    Each column takes its value from the latest row that does not omit it, including the existing
    record. Staged rows at or below that record's `last_stage_id` are skipped as already applied.
    """
    key = [STUDENTS.key]
    new_rows = (
        lookup_join(batch, existing.select(*key, "last_stage_id"), key)
        .filter(
            F.col("last_stage_id").isNull()
            | (F.col("stage_id") > F.col("last_stage_id"))
        )
        .withColumns({"submissions": F.lit(1), "is_fresh": F.lit(True)})
    )
    latest_values = (
        F.expr(
            f"max_by({f.name}, stage_id) FILTER (WHERE NOT {omitted_sql(f.name)}) AS {f.name}"
        )
        for f in STUDENTS.fields
    )
    return (
        union_all([new_rows, existing.withColumn("stage_id", F.col("last_stage_id"))])
        .groupBy(*key)
        .agg(
            *latest_values,
            F.sum("submissions").alias("submissions"),
            F.max("stage_id").alias("last_stage_id"),
            F.bool_or("is_fresh").alias("is_fresh"),
        )
        .filter("is_fresh")
        .drop("is_fresh")
    )
