"""Detect repeat calls from the same phone number within a time window."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialmart.calls.records import deduplicate_calls
from dialmart.functions.dates import DAY, shift_time, time_bucket
from dialmart.operators.joins import having_match, lookup_join
from dialmart.operators.proximity import flag_nearby_events
from dialmart.sources.partitioned import partition_by_day

CALLED_BEFORE = "repeated_phone_24H"
CALLED_AFTER = "cause_recall_phone_24H"
REPEAT_FLAGS = (CALLED_BEFORE, CALLED_AFTER)


def with_repeat_flags(
    calls: DataFrame, horizon: timedelta = DAY, ignore_phones: Sequence[str] = ()
) -> DataFrame:
    """Add both repeat flags to a DataFrame with one row per call.

    Placeholders such as UNKNOWN are treated as regular numbers unless listed in `ignore_phones`.
    """
    phone_col = "phone_number"
    if ignore_phones:
        calls = calls.withColumn(
            "_line", F.when(~calls[phone_col].isin(*ignore_phones), calls[phone_col])
        )
        phone_col = "_line"
    flagged = flag_nearby_events(
        calls, [phone_col], "start_date", "ivr_id", horizon, REPEAT_FLAGS
    )
    return flagged.drop("_line")


def compute_repeat_flags(
    calls: DataFrame, horizon: timedelta = DAY, ignore_phones: Sequence[str] = ()
) -> DataFrame:
    """Flag per `ivr_id` whether the same number also called within `horizon` before, and after."""
    distinct_calls = deduplicate_calls(calls, "phone_number", "start_date")
    return with_repeat_flags(distinct_calls, horizon, ignore_phones).select(
        "ivr_id", *REPEAT_FLAGS
    )


def compute_forward_only_flags(calls: DataFrame) -> DataFrame:
    """Compute the flags as in legacy reports: both look ahead, and duplicate rows are kept."""
    flags = compute_repeat_flags(calls).withColumn(CALLED_BEFORE, F.col(CALLED_AFTER))
    return lookup_join(calls.select("ivr_id"), flags, ["ivr_id"], "inner")


def find_neighbouring_calls(calls: DataFrame, target_calls: DataFrame) -> DataFrame:
    """Return candidate repeats of `target_calls`: same phone number, same or adjacent day."""
    day = time_bucket("start_date", DAY)
    join_keys = target_calls.select(
        "phone_number", F.explode(F.sequence(day - 1, day + 1)).alias("_day")
    )
    return having_match(
        calls.withColumn("_day", day), join_keys, ["phone_number", "_day"]
    ).drop("_day")


def get_neighbouring_day_partitions(calls: DataFrame) -> list[int]:
    """Return the partitions for each call's start day and the days before and after it."""
    shifted_times = F.array(
        *(shift_time("start_date", days * DAY) for days in (-1, 0, 1))
    )
    return partition_by_day("nearby").partitions_of(
        calls.select(F.explode(shifted_times).alias("nearby"))
    )
