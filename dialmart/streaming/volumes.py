"""Streaming jobs that maintain call counts."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialmart.calls.fixes import calls_to_states, fixes_to_states, get_latest_states
from dialmart.calls.indicators import OUTAGE_MODULE
from dialmart.calls.records import HANGUP, TRANSFER, call_id_layout, routing_group
from dialmart.functions.conditions import all_not_null
from dialmart.functions.dates import DAY, HOUR, day_id, floor_time
from dialmart.functions.numbers import flag
from dialmart.operators.joins import having_match, union_all
from dialmart.plans.corrections import get_corrected_calls_table
from dialmart.reports.traffic import is_outage_level
from dialmart.scratch import checkpoint
from dialmart.sources.partitioned import (
    PartitionedTable,
    partition_by_day,
    partition_by_month,
)
from dialmart.sources.schemas import (
    BIGINT,
    CALL_KEY,
    DOUBLE,
    STRING,
    TIMESTAMP,
    build_schema,
)
from dialmart.sources.warehouse import Warehouse
from dialmart.streaming.job import StreamJob
from dialmart.streaming.tally import IdempotentCounter


class HourlyVolume(StreamJob):
    """Count calls, hang-ups and transfers per hour and routing group.

    Counted calls are appended to a day-partitioned table, so duplicates are detected however late
    they arrive. The job keeps no other state and never rewrites a call table.
    """

    name = "hourly_volume_live"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        key_schema = build_schema(hour_start=TIMESTAMP, vdn_aggregation=STRING)
        count_schema = build_schema(calls=BIGINT, hangups=BIGINT, transfers=BIGINT)
        seen_schema = build_schema(
            key_schema, count_schema, ivr_id=DOUBLE, batch_id=BIGINT
        )
        self._seen = PartitionedTable(
            warehouse, f"{self.name}_calls", seen_schema, partition_by_day("hour_start")
        )
        monthly_layout = partition_by_month(day_id("hour_start"))
        self._hours = IdempotentCounter(
            warehouse, self.name, key_schema, count_schema.names, monthly_layout
        )

    def arrivals(self, calls: DataFrame) -> DataFrame:
        return calls.filter(all_not_null("start_date")).select(
            "ivr_id",
            floor_time("start_date", HOUR).alias("hour_start"),
            routing_group(),
            F.lit(1).alias("calls"),
            flag(F.col("ivr_result") == HANGUP).alias("hangups"),
            flag(F.col("ivr_result") == TRANSFER).alias("transfers"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._seen.append_unseen(
            batch.distinct().withColumn("batch_id", F.lit(batch_id)), CALL_KEY
        )
        new_calls = self._seen.read_beside(batch).filter(F.col("batch_id") == batch_id)
        self._hours.move(new_calls, new_calls.limit(0), batch_id)

    def read(self) -> DataFrame:
        return self._hours.read()


class OutageAlerts(StreamJob):
    """Report one-hour sliding windows in which many calls reached the mass-outage notice.

    A call and its notice may arrive in either order, so state is stored per call ID and each
    batch's change to that state is applied to the window counts. Each partition of the state
    table covers a time range of length `span`.
    """

    name = "outage_alerts_live"

    def __init__(self, warehouse: Warehouse, span: timedelta = DAY):
        super().__init__(warehouse)
        state_schema = build_schema(
            ivr_id=DOUBLE, start_date=TIMESTAMP, masiva_lg=BIGINT
        )
        window_schema = build_schema(window_start=TIMESTAMP, window_end=TIMESTAMP)
        count_schema = build_schema(calls=BIGINT, outage_calls=BIGINT)
        id_layout = call_id_layout(span=span)
        self._known = PartitionedTable(
            warehouse, f"{self.name}_calls", state_schema, id_layout
        )
        monthly_layout = partition_by_month(day_id("window_start"))
        self._windows = IdempotentCounter(
            warehouse,
            f"{self.name}_windows",
            window_schema,
            count_schema.names,
            monthly_layout,
        )
        self._alerts = warehouse.table(
            self.name, build_schema(window_schema, count_schema)
        )

    def arrivals(self, calls: DataFrame, modules: DataFrame) -> DataFrame:
        calls_with_start = calls.filter(all_not_null("start_date"))
        notices = modules.filter(
            all_not_null("ivr_id") & (F.col("module_name") == OUTAGE_MODULE)
        )
        return union_all(
            [
                calls_with_start.select(
                    "ivr_id", "start_date", F.lit(0).alias("masiva_lg")
                ),
                notices.select("ivr_id", F.lit(1).alias("masiva_lg")),
            ]
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        old_states = checkpoint(
            having_match(self._known.read_beside(batch), batch, CALL_KEY)
        )
        new_states = checkpoint(
            batch.unionByName(old_states)
            .groupBy("ivr_id")
            .agg(
                F.max("start_date").alias("start_date"),
                F.max("masiva_lg").alias("masiva_lg"),
            )
        )
        self._windows.move(
            self._in_windows(new_states), self._in_windows(old_states), batch_id
        )
        self._alerts.overwrite(self._windows.read().filter(is_outage_level()))
        self._known.upsert(new_states.exceptAll(old_states), CALL_KEY)

    def read(self) -> DataFrame:
        return self._alerts.read()

    @staticmethod
    def _in_windows(states: DataFrame) -> DataFrame:
        return states.select(
            F.window("start_date", "1 hour", "15 minutes"), "masiva_lg"
        ).select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            F.lit(1).alias("calls"),
            F.col("masiva_lg").alias("outage_calls"),
        )


class CorrectedCounts(StreamJob):
    """Apply incoming fixes to stored calls and update the counts per day and result."""

    name = "daily_results_live"
    _OPENING_BATCH = -1

    def __init__(self, warehouse: Warehouse, calls: DataFrame, span: timedelta = DAY):
        """Use `calls` for the initial load. It is not read if the job has already stored calls."""
        super().__init__(warehouse)
        key_schema = build_schema(day_id=BIGINT, ivr_result=STRING)
        self._counts = IdempotentCounter(
            warehouse,
            self.name,
            key_schema,
            ["calls"],
            partition_by_month(F.col("day_id")),
        )
        self._calls = get_corrected_calls_table(warehouse, f"{self.name}_calls", span)
        if not self._calls.partitions():
            self.apply(calls_to_states(calls), self._OPENING_BATCH)

    def arrivals(self, fixes: DataFrame) -> DataFrame:
        return fixes_to_states(fixes)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        old_states = checkpoint(
            having_match(self._calls.read_beside(batch), batch, CALL_KEY)
        )
        new_states = checkpoint(get_latest_states(batch.unionByName(old_states)))
        self._counts.move(
            self._counted(new_states), self._counted(old_states), batch_id
        )
        self._calls.upsert(
            new_states.select(old_states.columns).exceptAll(old_states), CALL_KEY
        )

    def read(self) -> DataFrame:
        return self._counts.read().filter(F.col("calls") > 0)

    @staticmethod
    def _counted(states: DataFrame) -> DataFrame:
        return states.filter(~F.col("is_deleted")).select(
            day_id("start_date").alias("day_id"), "ivr_result", F.lit(1).alias("calls")
        )
