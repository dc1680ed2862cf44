"""Forecast one week of hourly call volume per routing group."""

import sys
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialmart.calls.records import ROUTING_GROUPS, deduplicate_calls, routing_group
from dialmart.functions.conditions import all_not_null
from dialmart.functions.dates import HOUR, WEEK, micros
from dialmart.functions.numbers import flag, floor_div
from dialmart.scratch import checkpoint

_HOURS_PER_WEEK = WEEK // HOUR
_FORECAST_KEYS = ["vdn_aggregation", "hour_of_week"]
# At any volume, counts up to this multiple of the hour's baseline are growth rather than bursts.
_BURST_MULTIPLE = 2


def forecast_week(
    calls: DataFrame, start: datetime, decay: float = 0.85, prior_calls: float = 100.0
) -> DataFrame:
    """Return forecast and actual call counts per group for the 168 hours from `start`.

    An hour's rate is its exponentially weighted mean over earlier weeks, using `decay` per week,
    with bursts such as outages damped. Low-volume rates are noisy, so they are shrunk towards a
    seasonal baseline: the product of the group, weekday and hour-of-day levels. This prior has the
    weight of `prior_calls` calls.
    After the first aggregation, every DataFrame here has at most four rows per hour.
    """
    start_micros = F.unix_micros(F.lit(start))
    hour = floor_div(F.unix_micros("start_date") - start_micros, micros(HOUR)).alias(
        "hour"
    )
    hourly_counts = checkpoint(
        deduplicate_calls(
            calls.filter(all_not_null("start_date")), routing_group(), hour
        )
        .groupBy("vdn_aggregation", "hour")
        .agg(F.count("*").alias("calls"))
        .withColumn("hour_of_week", F.pmod("hour", _HOURS_PER_WEEK))
    )
    week = floor_div(F.col("hour"), _HOURS_PER_WEEK)
    history = hourly_counts.filter("hour < 0").withColumns(
        {"week": week, "weight": F.pow(F.lit(decay), -week - 1)}
    )
    exposure = _exposure(history, decay)
    observed = (
        history.withColumn("calls", _cap_bursts(exposure))
        .groupBy(*_FORECAST_KEYS)
        .agg(F.sum(F.col("weight") * F.col("calls")).alias("observed"))
    )
    actuals = hourly_counts.filter(F.col("hour").between(0, _HOURS_PER_WEEK - 1)).drop(
        "hour"
    )
    forecast_grid = (
        calls.sparkSession.range(_HOURS_PER_WEEK, numPartitions=1)
        .select(F.explode(F.lit(list(ROUTING_GROUPS))), "id")
        .toDF(*_FORECAST_KEYS)
        .join(observed, _FORECAST_KEYS, "left")
        .join(actuals, _FORECAST_KEYS, "left")
        .fillna(0)
        .withColumn("exposure", exposure)
        .withColumn("profile", _seasonal_baseline())
    )
    expected = F.col("exposure") * F.col("profile")
    forecast = (
        F.col("profile") * (F.col("observed") + prior_calls) / (expected + prior_calls)
    )
    return forecast_grid.select(
        "vdn_aggregation",
        F.timestamp_micros(start_micros + F.col("hour_of_week") * micros(HOUR)).alias(
            "hour_start"
        ),
        F.col("calls").alias("actual_calls"),
        forecast.alias("forecast_calls"),
    )


def _exposure(history: DataFrame, decay: float) -> Column:
    """Sum the weights of all weeks since the first call, including empty ones, per hour of week.

    Calls whose weight has decayed to machine epsilon are ignored when finding the first call.
    """
    effective_history = history.filter(F.col("weight") > sys.float_info.epsilon)
    first_hour = effective_history.agg(F.min("hour")).first()[0]
    if first_hour is None:
        return F.lit(0.0)
    first_week, hour_of_week = divmod(first_hour, _HOURS_PER_WEEK)
    weights = [decay**age for age in range(-first_week)]
    return sum(weights[:-1]) + flag(F.col("hour_of_week") >= hour_of_week) * weights[-1]


def _cap_bursts(exposure: Column) -> Column:
    """Damp call counts that spike above the baseline, the same hour's weighted mean in other weeks.

    A burst exceeds both `_BURST_MULTIPLE` times the baseline and the baseline plus three Poisson
    standard deviations. A count just over this threshold is capped near it. Larger spikes are more
    likely to be outages, so an excess of n times the allowed amount is reduced to 1/n of that amount.
    """
    weighted_calls = F.col("weight") * F.col("calls")
    other_weeks_calls = (
        F.sum(weighted_calls).over(Window.partitionBy(*_FORECAST_KEYS)) - weighted_calls
    )
    baseline = F.when(
        exposure > F.col("weight"), other_weeks_calls / (exposure - F.col("weight"))
    )
    max_excess = F.greatest((_BURST_MULTIPLE - 1) * baseline, 3 * F.sqrt(baseline + 1))
    excess = F.col("calls") - baseline
    return F.when(
        excess > max_excess, baseline + max_excess * max_excess / excess
    ).otherwise(F.col("calls"))


def _seasonal_baseline() -> Column:
    """Scale the group's hourly rate by weekday and hour-of-day indices pooled across all groups."""

    def compute_rate(*partition_cols: Column | str) -> Column:
        window = Window.partitionBy(*partition_cols)
        return F.try_divide(
            F.sum("observed").over(window), F.sum("exposure").over(window)
        )

    def compute_seasonal_index(period: Column) -> Column:
        return F.coalesce(F.try_divide(compute_rate(period), compute_rate()), F.lit(1))

    weekday = floor_div(F.col("hour_of_week"), 24)
    hour_of_day = F.col("hour_of_week") % 24
    return (
        F.zeroifnull(compute_rate("vdn_aggregation"))
        * compute_seasonal_index(weekday)
        * compute_seasonal_index(hour_of_day)
    )
