"""Find events with the same key that are close in time, without pairwise comparison."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialmart.functions.conditions import all_not_null
from dialmart.functions.dates import micros, time_bucket
from dialmart.functions.numbers import flag, floor_div
from dialmart.operators.joins import lookup_join


def flag_nearby_events(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    max_gap: timedelta,
    flag_cols: tuple[str, str],
    num_salts: int = 128,
) -> DataFrame:
    """Add two 0/1 flags for another event with the same key within `max_gap` before and after.

    Both bounds are inclusive, so simultaneous events set both flags on each other. An event with a
    null key or time gets 0 for both. Event ids must be unique per key.

    Only adjacent events need comparing. The first pass compares events within salted time buckets
    of width `max_gap`. The second compares the first and last events of all a key's salted buckets,
    so a hot key sends at most 2 * `num_salts` events per time bucket to one task. No match is
    missed, because an interior event has a boundary event on either side in the same time bucket.
    """
    is_valid = all_not_null(*keys, time_col)
    time_us = F.unix_micros(time_col)
    id_hash = F.xxhash64(id_col)
    prev_gap = F.col("_back")
    next_gap = F.col("_ahead")
    max_gap_us = micros(max_gap)
    conditions = (
        (prev_gap <= max_gap_us) | (next_gap == 0),
        (next_gap <= max_gap_us) | (prev_gap == 0),
    )

    def update_flags(df: DataFrame, partition_key: Column) -> DataFrame:
        window = Window.partitionBy(*keys, "_lane").orderBy(time_col)
        gaps = {
            "_back": time_us - F.lag(time_us).over(window),
            "_ahead": F.lead(time_us).over(window) - time_us,
        }
        flags = {
            name: F.greatest(name, flag(is_valid & is_near))
            for name, is_near in zip(flag_cols, conditions)
        }
        return (
            df.withColumn("_lane", partition_key).withColumns(gaps).withColumns(flags)
        )

    # Events that need no comparison are partitioned by id hash to avoid skew.
    salted_bucket = time_bucket(time_col, max_gap) * num_salts + F.pmod(
        id_hash, num_salts
    )
    is_boundary = is_valid & (prev_gap.isNull() | next_gap.isNull())
    flagged = events.withColumns(dict.fromkeys(flag_cols, F.lit(0)))
    flagged = update_flags(flagged, F.when(is_valid, salted_bucket).otherwise(id_hash))
    flagged = update_flags(flagged, F.when(~is_boundary, id_hash))
    return flagged.select(*events.columns, *flag_cols)


def flag_events_in_band(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    band: tuple[timedelta, timedelta],
    flag_col: str,
) -> DataFrame:
    """Add a 0/1 flag for an event with the same key and a different id at a time offset in `band`.

    Both bounds are inclusive, and either may be negative or positive. Ids may repeat, even at
    different times. An event with a null key, time or id gets 0 and matches no other event.

    Time buckets are as wide as the band, so a band covers the end of one and the start of the next.
    Each bucket thus needs only its first and last events and, for each, the nearest with another id.
    """
    lower, upper = map(micros, band)
    if lower > upper:
        raise ValueError("the band must not end before it begins")
    time_us = F.unix_micros(time_col)
    bucket_width = upper - lower + 1
    bucket_keys = [*keys, "_slot"]
    event = F.struct(time_us.alias("at"), F.col(id_col).alias("id"))
    valid_events = events.filter(all_not_null(*keys, time_col, id_col))
    bucketed = valid_events.withColumn("_slot", floor_div(time_us, bucket_width))
    agg_funcs = {"_last": F.max, "_first": F.min}

    boundaries = bucketed.groupBy(*bucket_keys).agg(
        *(func(event).alias(name) for name, func in agg_funcs.items())
    )
    fallback_times = (
        func(F.when(F.col(id_col) != F.col(name)["id"], time_us)).alias(f"{name}_other")
        for name, func in agg_funcs.items()
    )
    candidates = (
        lookup_join(bucketed, boundaries, bucket_keys, "inner")
        .groupBy(*bucket_keys, *agg_funcs)
        .agg(*fallback_times)
    )

    flagged = events.withColumn(flag_col, F.lit(0))
    for name, offset in zip(agg_funcs, (lower, upper)):
        probe_df = flagged.withColumn(
            "_slot", floor_div(time_us + offset, bucket_width)
        )
        is_same_id = F.col(name)["id"] == F.col(id_col)
        other_time = F.when(is_same_id, F.col(f"{name}_other")).when(
            ~is_same_id, F.col(name)["at"]
        )
        updated_flag = F.greatest(
            flag_col, flag((other_time - time_us).between(lower, upper))
        )
        flagged = lookup_join(probe_df, candidates, bucket_keys).select(
            *events.columns, updated_flag.alias(flag_col)
        )
    return flagged


def sessionize_spans(
    spans: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: timedelta,
    session_col: str,
) -> DataFrame:
    """Group spans separated by at most `max_gap` into sessions, numbered from 1 per key.

    Callers first aggregate their events to one span per key and time bucket. The rows per key are
    then bounded by the number of buckets, regardless of event count.
    """
    window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    prev_max_end = F.max(F.unix_micros(end_col)).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = F.unix_micros(start_col) - prev_max_end <= micros(max_gap)
    return spans.withColumn(session_col, 1 - flag(is_same_session)).withColumn(
        session_col, F.sum(session_col).over(window)
    )
