"""Streaming validation of academy payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialmart.academy.payments import amount
from dialmart.academy.tables import PAYMENTS
from dialmart.constraints.checks import with_first_violation
from dialmart.constraints.declarations import Tables
from dialmart.scratch import checkpoint
from dialmart.sources.schemas import BIGINT, STRING, build_schema
from dialmart.sources.warehouse import Warehouse
from dialmart.streaming.job import StreamJob


class PaymentValidation(StreamJob):
    """Write valid payments to a typed table and quarantine the rest with their first violation.

    Both tables are partitioned by batch ID, so a replayed batch overwrites its own partition.
    """

    name = "pagos_live"

    def __init__(self, warehouse: Warehouse, parent_tables: Tables):
        """`parent_tables` holds the students and employees used in FK checks until a restart."""
        super().__init__(warehouse)
        self._people = parent_tables
        accepted_schema = build_schema(
            PAYMENTS.schema, stage_id=BIGINT, batch_id=BIGINT
        )
        quarantine_schema = build_schema(
            PAYMENTS.staged_schema, verdict=STRING, batch_id=BIGINT
        )
        self._accepted = warehouse.table(self.name, accepted_schema, ["batch_id"])
        self._quarantine = warehouse.table(
            f"{self.name}_quarantine", quarantine_schema, ["batch_id"]
        )

    def arrivals(self, payments: DataFrame) -> DataFrame:
        return payments.select(*PAYMENTS.staged_schema.names)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with_batch_id = batch.withColumn("batch_id", F.lit(batch_id))
        validated = checkpoint(
            with_first_violation(with_batch_id, PAYMENTS, self._people, "verdict")
        )
        is_valid = F.col("verdict").isNull()
        self._accepted.overwrite(
            PAYMENTS.with_stored_values(validated.filter(is_valid))
        )
        self._quarantine.overwrite(validated.filter(~is_valid))

    def read(self) -> DataFrame:
        accepted = self._accepted.read().select("stage_id", "monto", F.lit("accepted"))
        return (
            self._quarantine.read()
            .select("stage_id", amount(), "verdict")
            .union(accepted)
        )
