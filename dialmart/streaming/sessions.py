"""Incremental sessionization of redials per phone number, with support for out-of-order calls."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialmart.calls.records import is_traceable
from dialmart.functions.dates import (
    DAY,
    MICROSECOND,
    shift_time,
    bucket_start,
    time_bucket,
)
from dialmart.functions.numbers import MISSING_INTEGER
from dialmart.operators.joins import having_match, union_all
from dialmart.operators.proximity import sessionize_spans
from dialmart.scratch import checkpoint
from dialmart.sources.partitioned import PartitionedTable, partition_by_day
from dialmart.sources.schemas import BIGINT, CALL_KEY, STRING, TIMESTAMP, build_schema
from dialmart.sources.warehouse import Warehouse
from dialmart.streaming.calls import CALL_TIMING_SCHEMA
from dialmart.streaming.job import StreamJob

SESSION_SCHEMA = build_schema(
    phone_number=STRING, first_start=TIMESTAMP, last_start=TIMESTAMP, calls=BIGINT
)

_PHONE_KEY = ["phone_number"]


class CallerSessions(StreamJob):
    """Sessionize calls from the same phone number that start less than `gap` apart.

    New calls are merged with stored session aggregates rather than their individual calls, so the
    cost does not grow with session length. Each row records the ID of the batch that wrote it.
    Sessions are partitioned by start day; the rare ones lasting over a day go to the missing-day
    partition.
    """

    name = "caller_sessions_live"

    def __init__(self, warehouse: Warehouse, gap: timedelta = timedelta(minutes=30)):
        super().__init__(warehouse)
        self._gap = gap
        call_schema, session_schema = (
            build_schema(schema, batch_id=BIGINT)
            for schema in (CALL_TIMING_SCHEMA, SESSION_SCHEMA)
        )
        self._calls = PartitionedTable(
            warehouse, f"{self.name}_calls", call_schema, partition_by_day("start_date")
        )
        partition_time = F.when(
            F.col("last_start") <= shift_time("first_start", DAY), F.col("first_start")
        )
        self._sessions = PartitionedTable(
            warehouse, self.name, session_schema, partition_by_day(partition_time)
        )

    def arrivals(self, calls: DataFrame) -> DataFrame:
        return calls.filter(is_traceable()).select(*CALL_TIMING_SCHEMA.names)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        is_current_batch = F.col("batch_id") == batch_id
        with_batch_id = batch.distinct().withColumn("batch_id", F.lit(batch_id))
        self._calls.append_unseen(with_batch_id, CALL_KEY)
        spans = checkpoint(
            self._spans(self._calls.read_beside(batch).filter(is_current_batch))
        )
        candidates = self._sessions_in_reach(spans)
        is_replay = not candidates.filter(is_current_batch).isEmpty()
        if not is_replay:
            self._merge(spans, having_match(candidates, spans, _PHONE_KEY), batch_id)

    def read(self) -> DataFrame:
        return self._sessions.read().drop("batch_id")

    def _merge(self, spans: DataFrame, stored: DataFrame, batch_id: int) -> None:
        """Merge new spans with stored sessions and upsert the result, deleting superseded rows."""
        all_spans = union_all([spans, stored])
        max_gap = self._gap - MICROSECOND
        session_key = [*_PHONE_KEY, "chain"]
        sessionized = checkpoint(
            sessionize_spans(
                all_spans, _PHONE_KEY, "first_start", "last_start", max_gap, "chain"
            )
        )
        is_new = F.col("batch_id").isNull()
        merged = (
            sessionized.groupBy(*session_key)
            .agg(
                F.min("first_start").alias("first_start"),
                F.max("last_start").alias("last_start"),
                F.sum("calls").alias("calls"),
                F.when(F.bool_or(is_new), batch_id).alias("batch_id"),
            )
            .filter(F.col("batch_id").isNotNull())
        )
        superseded = having_match(
            sessionized.filter(~is_new), sessionized.filter(is_new), session_key
        )
        self._sessions.upsert(merged, [*_PHONE_KEY, "first_start"], retired=superseded)

    def _spans(self, calls: DataFrame) -> DataFrame:
        """Pre-aggregate by phone and gap-sized time bucket, whose calls always share a session."""
        buckets = calls.groupBy("phone_number", time_bucket("start_date", self._gap))
        return buckets.agg(
            F.min("start_date").alias("first_start"),
            F.max("start_date").alias("last_start"),
            F.count("*").alias("calls"),
        ).select(*SESSION_SCHEMA.names)

    def _sessions_in_reach(self, spans: DataFrame) -> DataFrame:
        """Read sessions longer than a day and those starting close enough to merge with `spans`."""
        earliest = shift_time("first_start", -self._gap - DAY)
        latest = shift_time("last_start", self._gap)
        days = spans.select(
            F.explode(F.sequence(time_bucket(earliest, DAY), time_bucket(latest, DAY)))
        )
        partitions = partition_by_day(bucket_start(F.col("col"), DAY)).partitions_of(
            days
        )
        return self._sessions.read([*partitions, MISSING_INTEGER])
