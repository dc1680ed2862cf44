"""Rolling event counts over trailing time windows."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialmart.functions.conditions import all_not_null
from dialmart.functions.dates import micros
from dialmart.operators.joins import lookup_join, union_all
from dialmart.operators.ordered import with_running_aggregates
from dialmart.scratch import checkpoint, materialise


def count_recent_events(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    lookbacks: Mapping[str, timedelta],
    hot_key_threshold: int = 16_384,
) -> DataFrame:
    """Add a count of the other events with the same key in each lookback window.

    Both bounds are inclusive. An event with a null key or time gets zeros. Keys with at most
    `hot_key_threshold` events use a plain window; larger keys use an equivalent parallel sweep.
    """
    events = checkpoint(events)
    is_valid = all_not_null(*keys, time_col)
    valid_events = events.filter(is_valid)
    key_counts = valid_events.groupBy(*keys).count()
    hot_keys = materialise(
        key_counts.filter(F.col("count") > hot_key_threshold).drop("count")
    )

    parts = [
        _count_by_window(
            lookup_join(valid_events, hot_keys, keys, "left_anti"),
            keys,
            time_col,
            lookbacks,
        ),
        events.filter(~is_valid).withColumns(dict.fromkeys(lookbacks, F.lit(0))),
    ]
    if not hot_keys.isEmpty():
        hot_key_events = lookup_join(valid_events, hot_keys, keys, "left_semi")
        parts.append(_count_by_sweep(hot_key_events, keys, time_col, id_col, lookbacks))
    return union_all(parts)


def _count_by_window(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    lookbacks: Mapping[str, timedelta],
) -> DataFrame:
    """Subtract two cumulative counts in linear time; Spark recomputes sliding frames per row."""
    window = Window.partitionBy(*keys).orderBy("_at")

    def count_up_to(offset: int) -> Column:
        return F.count("*").over(window.rangeBetween(Window.unboundedPreceding, offset))

    counts = {
        name: count_up_to(0) - count_up_to(-micros(span) - 1) - 1
        for name, span in lookbacks.items()
    }
    return (
        events.withColumn("_at", F.unix_micros(time_col))
        .withColumns(counts)
        .drop("_at")
    )


def _count_by_sweep(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    lookbacks: Mapping[str, timedelta],
) -> DataFrame:
    """Count with a sweep line: each event increments all counts, reads them, then expires from each.

    At equal timestamps, increments are ordered before reads, and reads before expirations.
    """
    add_phase, read_phase = 0, 1
    expire_phases = {
        name: phase for phase, name in enumerate(lookbacks, start=read_phase + 1)
    }
    offsets = {
        add_phase: 0,
        read_phase: 0,
        **{expire_phases[name]: micros(span) for name, span in lookbacks.items()},
    }
    sweep_points = (
        F.struct(
            (F.unix_micros(time_col) + offset).alias("_at"),
            F.lit(phase).alias("_phase"),
        )
        for phase, offset in offsets.items()
    )
    phase = F.col("_phase")
    running_counts = with_running_aggregates(
        events.select("*", F.inline(F.array(*sweep_points))),
        keys,
        ["_at", "_phase", id_col],
        sums={
            name: F.when(phase == add_phase, 1).when(phase == expire_phases[name], -1)
            for name in lookbacks
        },
    )
    counts_excluding_self = ((F.col(name) - 1).alias(name) for name in lookbacks)
    return running_counts.filter(phase == read_phase).select(
        *events.columns, *counts_excluding_self
    )
