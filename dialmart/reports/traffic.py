"""Call traffic reports: daily indicators, volume, outage periods and peak concurrency."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialmart.calls.indicators import outage_calls, extract_step_attributes
from dialmart.calls.records import deduplicate_calls, routing_group
from dialmart.calls.repeats import CALLED_AFTER, CALLED_BEFORE, with_repeat_flags
from dialmart.functions.conditions import all_not_null
from dialmart.functions.dates import (
    DAY,
    HOUR,
    day_id,
    floor_time,
    shift_time,
    bucket_start,
    time_bucket,
    utc_date,
)
from dialmart.functions.text import known_or_null
from dialmart.operators.joins import lookup_join, with_attributes
from dialmart.operators.proximity import sessionize_spans
from dialmart.scratch import checkpoint
from dialmart.sources.datasets import CallTables
from dialmart.sources.schemas import CALL_KEY

CUBE_DIMENSIONS = ("vdn_aggregation", "customer_segment", "ivr_language", "ivr_result")

_COUNTED_FLAGS = {
    "masiva_calls": "masiva_lg",
    "by_phone_calls": "info_by_phone_lg",
    "by_dni_calls": "info_by_dni_lg",
    "repeated_calls": CALLED_BEFORE,
    "recalled_calls": CALLED_AFTER,
}


def compute_daily_indicators(tables: CallTables) -> DataFrame:
    """Count total calls and calls with each summary flag, per start day and routing group."""
    calls = deduplicate_calls(
        tables.calls, "phone_number", "start_date", routing_group()
    )
    flagged = with_repeat_flags(calls).withColumn("day_id", day_id("start_date"))
    attributes = [
        outage_calls(tables.modules),
        extract_step_attributes(tables, identities=()),
    ]
    return (
        with_attributes(
            flagged.drop("phone_number", "start_date"), attributes, CALL_KEY
        )
        .groupBy("day_id", "vdn_aggregation")
        .agg(
            F.count("*").alias("calls"),
            *(
                F.count_if(F.col(flag) == 1).alias(name)
                for name, flag in _COUNTED_FLAGS.items()
            ),
        )
    )


def build_volume_cube(calls: DataFrame) -> DataFrame:
    """Compute calls, distinct callers and mean duration for all 16 grouping sets of four dimensions.

    `rolled_up` is a bitmask of the dimensions aggregated in each row. Durations outside 0 to 24
    hours are excluded from the mean. Calls are pre-aggregated per phone to reduce the number of
    rows the cube expands.
    """
    duration = F.col("total_duration")
    phone_totals = (
        deduplicate_calls(
            calls,
            routing_group(),
            *CUBE_DIMENSIONS[1:],
            known_or_null(F.col("phone_number")).alias("phone"),
            F.when(duration.between(0, DAY.total_seconds()), duration).alias("seconds"),
        )
        .groupBy(*CUBE_DIMENSIONS, "phone")
        .agg(
            F.count("*").alias("calls"),
            F.sum("seconds").alias("seconds"),
            F.count("seconds").alias("timed"),
        )
    )
    cube = phone_totals.cube(*CUBE_DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("calls").alias("calls"),
        F.count_distinct("phone").alias("callers"),
        F.try_divide(F.sum("seconds"), F.sum("timed")).alias("mean_duration"),
    )
    return cube.select(
        "rolled_up", *CUBE_DIMENSIONS, "calls", "callers", "mean_duration"
    )


def is_outage_level() -> Column:
    """Check the outage threshold: `outage_calls` is at least 2 and at least 25% of `calls`."""
    return (F.col("outage_calls") >= 2) & (F.col("outage_calls") * 4 >= F.col("calls"))


def find_outage_periods(calls: DataFrame, modules: DataFrame) -> DataFrame:
    """Merge consecutive clock hours meeting the outage threshold and count affected callers."""
    call_starts = deduplicate_calls(
        calls.filter(all_not_null("start_date")), "phone_number", "start_date"
    )
    affected_phone = F.when(
        F.col("masiva_lg") == 1, known_or_null(F.col("phone_number"))
    )
    hourly_phone_counts = checkpoint(
        call_starts.join(outage_calls(modules), "ivr_id", "left")
        .groupBy(
            floor_time("start_date", HOUR).alias("hour"), affected_phone.alias("phone")
        )
        .agg(F.count("*").alias("calls"), F.count("masiva_lg").alias("outage_calls"))
    )
    sums = [F.sum(name).alias(name) for name in ("calls", "outage_calls")]
    outage_hours = (
        hourly_phone_counts.groupBy("hour")
        .agg(*sums)
        .filter(is_outage_level())
        .select("hour", shift_time("hour", HOUR).alias("hour_end"))
    )
    periods = sessionize_spans(
        outage_hours, [], "hour", "hour_end", timedelta(0), "period"
    )
    return (
        lookup_join(hourly_phone_counts, periods, ["hour"], "inner")
        .groupBy("period")
        .agg(
            F.min("hour").alias("period_start"),
            F.max("hour_end").alias("period_end"),
            *sums,
            F.count_distinct("phone").alias("callers"),
        )
        .drop("period")
    )


def compute_daily_peak_concurrency(calls: DataFrame) -> DataFrame:
    """Compute peak concurrent calls per UTC day and the time each peak was first reached.

    Uses a sweep line where call starts count +1 and ends -1. Each interval is summarized by its
    net delta (`change`) and maximum prefix sum (`rise`). These summaries roll up from timestamps
    to minutes to days, so the final single-partition window processes only one row per day.
    """
    valid_calls = calls.filter(F.col("end_date") > F.col("start_date"))
    # Zero-delta events make midnight, with its carried-over calls, a candidate for the daily peak.
    events = (
        F.struct(event_time.alias("at"), F.lit(delta).alias("change"))
        for column, sign in (("start_date", 1), ("end_date", -1))
        for event_time, delta in ((F.col(column), sign), (floor_time(column, DAY), 0))
    )
    timestamp_deltas = (
        deduplicate_calls(valid_calls, "start_date", "end_date")
        .select(F.inline(F.array(*events)))
        .groupBy("at")
        .agg(F.sum("change").alias("change"))
        .withColumns({"rise": F.col("change"), "peak_at": F.col("at")})
    )
    daily_summaries = _roll_up_intervals(
        _roll_up_intervals(timestamp_deltas, timedelta(minutes=1)), DAY
    )

    # Forward-fill days without events for as long as calls remain in progress.
    day_window = Window.orderBy("day")
    end_of_day_calls = F.sum("change").over(day_window)
    gap_days = F.when(
        end_of_day_calls > 0, F.lead("day").over(day_window) - F.col("day") - 1
    ).otherwise(0)
    is_gap_day = F.col("days_later") > 0
    midnight = bucket_start(F.col("day") + F.col("days_later"), DAY)
    peak_calls = F.col("closing") + F.when(is_gap_day, 0).otherwise(
        F.col("rise") - F.col("change")
    )
    return (
        daily_summaries.withColumn("day", time_bucket("at", DAY))
        .withColumns({"closing": end_of_day_calls, "quiet_days": gap_days})
        .withColumn("days_later", F.explode(F.sequence(F.lit(0), "quiet_days")))
        .select(
            utc_date(midnight).alias("call_day"),
            peak_calls.alias("peak_calls"),
            F.when(is_gap_day, midnight).otherwise(F.col("peak_at")).alias("peak_at"),
        )
        .filter(F.col("peak_calls") > 0)
    )


def _roll_up_intervals(intervals: DataFrame, width: timedelta) -> DataFrame:
    bucket_window = Window.partitionBy("wider").orderBy("at")
    preceding_delta = F.sum("change").over(bucket_window) - F.col("change")
    peak_sort_key = F.struct(-F.col("rise"), "peak_at")
    return (
        intervals.withColumn("wider", floor_time("at", width))
        .withColumn("rise", preceding_delta + F.col("rise"))
        .groupBy(F.col("wider").alias("at"))
        .agg(
            F.sum("change").alias("change"),
            F.max("rise").alias("rise"),
            F.min_by("peak_at", peak_sort_key).alias("peak_at"),
        )
    )
