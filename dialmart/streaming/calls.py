"""Streaming jobs that maintain one row per call."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialmart.calls.indicators import LOOKUP_FLAGS, STEP_ORDER, succeeded
from dialmart.calls.records import call_id_layout, routing_group
from dialmart.calls.repeats import (
    REPEAT_FLAGS,
    find_neighbouring_calls,
    get_neighbouring_day_partitions,
    with_repeat_flags,
)
from dialmart.functions.aggregates import first_known
from dialmart.functions.dates import DAY, date_id
from dialmart.functions.numbers import flag
from dialmart.scratch import checkpoint
from dialmart.sources.partitioned import PartitionedTable, partition_by_day
from dialmart.sources.schemas import (
    BIGINT,
    CALL_SCHEMA,
    CALL_KEY,
    DOUBLE,
    STRING,
    TIMESTAMP,
    build_schema,
)
from dialmart.sources.warehouse import Warehouse
from dialmart.streaming.job import StreamJob

CALL_TIMING_SCHEMA = build_schema(
    ivr_id=DOUBLE, phone_number=STRING, start_date=TIMESTAMP
)


class CallIngest(StreamJob):
    """Append deduplicated calls. Duplicates share a start day, so only that partition is read."""

    name = "ivr_calls_live"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        schema = build_schema(CALL_SCHEMA, start_date_id=BIGINT, vdn_aggregation=STRING)
        self._calls = PartitionedTable(
            warehouse, self.name, schema, partition_by_day("start_date")
        )

    def arrivals(self, calls: DataFrame) -> DataFrame:
        start_date_id = date_id("start_date").alias("start_date_id")
        return calls.select(*CALL_SCHEMA.names, start_date_id, routing_group())

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._calls.append_unseen(batch.distinct(), CALL_KEY)

    def read(self) -> DataFrame:
        return self._calls.read()


class CallIndicators(StreamJob):
    """Maintain each call's lookup flags and first billing account.

    Each stored row includes the position of the step that supplied the account, so it can be
    re-aggregated with incoming steps. Each partition covers a time range of length `span`; a
    shorter span means less data is rewritten per update.
    """

    name = "call_indicators_live"

    def __init__(self, warehouse: Warehouse, span: timedelta = DAY):
        super().__init__(warehouse)
        schema = build_schema(
            ivr_id=DOUBLE,
            **dict.fromkeys([*LOOKUP_FLAGS, *STEP_ORDER], BIGINT),
            billing_account_id=STRING,
        )
        self._indicators = PartitionedTable(
            warehouse, self.name, schema, call_id_layout(span=span)
        )

    def arrivals(self, steps: DataFrame) -> DataFrame:
        flags = {name: flag(succeeded(step)) for name, step in LOOKUP_FLAGS.items()}
        steps_with_id = steps.filter(F.col("ivr_id").isNotNull())
        return steps_with_id.withColumns(flags).select(*self._indicators.schema.names)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        updates = checkpoint(self._per_call(batch))
        stored = checkpoint(
            self._indicators.read_beside(updates).join(updates, "ivr_id", "left_semi")
        )
        changed = (
            self._per_call(updates.unionByName(stored))
            .select(stored.columns)
            .exceptAll(stored)
        )
        self._indicators.upsert(changed, CALL_KEY)

    def read(self) -> DataFrame:
        return self._indicators.read().drop(*STEP_ORDER)

    @staticmethod
    def _per_call(df: DataFrame) -> DataFrame:
        account = first_known(["billing_account_id"], STEP_ORDER).alias("account")
        per_call = df.groupBy("ivr_id").agg(
            *(F.max(n).alias(n) for n in LOOKUP_FLAGS), account
        )
        return per_call.select("ivr_id", *LOOKUP_FLAGS, "account.*")


class RepeatFlags(StreamJob):
    """Maintain both 24-hour repeat flags, updating stored calls as neighbouring calls arrive."""

    name = "repeat_flags_live"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        schema = build_schema(CALL_TIMING_SCHEMA, **dict.fromkeys(REPEAT_FLAGS, BIGINT))
        self._flags = PartitionedTable(
            warehouse, self.name, schema, partition_by_day("start_date")
        )

    def arrivals(self, calls: DataFrame) -> DataFrame:
        return calls.select(*CALL_TIMING_SCHEMA.names)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        neighbours = checkpoint(
            find_neighbouring_calls(
                self._flags.read(get_neighbouring_day_partitions(batch)), batch
            )
        )
        flagged = with_repeat_flags(
            batch.unionByName(neighbours.drop(*REPEAT_FLAGS)).distinct()
        )

        # A stored flag may have been set by a call not loaded here, so flags are never cleared.
        stored = neighbours.select("ivr_id", F.struct(*REPEAT_FLAGS).alias("stored"))
        changed = (
            flagged.join(stored, "ivr_id", "left")
            .withColumns(
                {name: F.greatest(name, F.col("stored")[name]) for name in REPEAT_FLAGS}
            )
            .filter(~F.col("stored").eqNullSafe(F.struct(*REPEAT_FLAGS)))
        )
        self._flags.upsert(changed, CALL_KEY)

    def read(self) -> DataFrame:
        return self._flags.read().select(
            F.col("ivr_id").alias("calls_ivr_id"), *REPEAT_FLAGS
        )
