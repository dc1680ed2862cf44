"""Phone-level reports: sessionized episodes, rolling call counts and weekly cohorts."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialmart.calls.records import deduplicate_calls, get_traceable_calls
from dialmart.functions.dates import DAY, HOUR, WEEK, time_bucket, utc_date
from dialmart.operators.proximity import sessionize_spans
from dialmart.operators.rolling import count_recent_events

TRAILING_WINDOWS = {"calls_1h": HOUR, "calls_24h": DAY, "calls_168h": WEEK}


def build_episodes(calls: DataFrame, max_gap: timedelta = DAY) -> DataFrame:
    """Sessionize each phone's calls into episodes with at most `max_gap` between start times.

    Calls in the same time bucket of width `max_gap` always share an episode, so they are
    pre-aggregated and only the buckets are sorted.
    """
    call_struct = F.struct("start_date", "ivr_id", "ivr_result")
    buckets = (
        get_traceable_calls(calls, "ivr_result")
        .groupBy("phone_number", time_bucket("start_date", max_gap))
        .agg(
            F.count("*").alias("calls"),
            F.min(call_struct).alias("first"),
            F.max(call_struct).alias("last"),
        )
    )
    start_column = "first.start_date"
    end_column = "last.start_date"
    first_call = F.min("first")
    last_call = F.max("last")
    return (
        sessionize_spans(
            buckets, ["phone_number"], start_column, end_column, max_gap, "episode_no"
        )
        .groupBy("phone_number", "episode_no")
        .agg(
            F.sum("calls").alias("calls"),
            first_call["start_date"].alias("first_start"),
            last_call["start_date"].alias("last_start"),
            first_call["ivr_result"].alias("first_result"),
            last_call["ivr_result"].alias("last_result"),
        )
    )


def compute_rolling_counts(
    calls: DataFrame, windows: Mapping[str, timedelta] = TRAILING_WINDOWS
) -> DataFrame:
    """For each call, count the other calls from the same phone in each trailing window."""
    call_starts = deduplicate_calls(calls, "phone_number", "start_date")
    rolling_counts = count_recent_events(
        call_starts, ["phone_number"], "start_date", "ivr_id", windows
    )
    return rolling_counts.select("ivr_id", *windows)


def build_weekly_cohorts(calls: DataFrame) -> DataFrame:
    """Group phones into cohorts by the week of their first call and compute weekly retention."""
    weekly_counts = (
        get_traceable_calls(calls)
        .groupBy("phone_number", F.trunc(utc_date("start_date"), "week").alias("week"))
        .count()
    )
    # Both windows have small partitions: one row per week.
    first_week = F.min("week").over(Window.partitionBy("phone_number"))
    cohort_size = F.max("callers").over(Window.partitionBy("cohort_week"))
    weeks_later = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    )
    return (
        weekly_counts.withColumn("cohort_week", first_week)
        .groupBy("cohort_week", weeks_later)
        .agg(F.count("*").alias("callers"), F.sum("count").alias("calls"))
        .withColumn("share", F.col("callers") / cohort_size)
    )
