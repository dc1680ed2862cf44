"""Approximate reports that use sketches and sampling to trade accuracy for lower cost."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialmart.calls.records import deduplicate_calls, routing_group, get_traceable_calls
from dialmart.functions.dates import utc_date
from dialmart.functions.numbers import ceil_div, is_finite
from dialmart.functions.text import is_known
from dialmart.operators.joins import lookup_join

STRATUM_COLUMNS = ("vdn_aggregation", "ivr_result")
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_BUCKET_BITS = 12


def estimate_distinct_callers(calls: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct phone counts for each day.

    Daily HyperLogLog sketches are merged to cover the longer windows. The standard error is
    1.04 / sqrt(2 ** `precision`), or 0.8% at the default precision.
    """
    daily_sketches = (
        get_traceable_calls(calls)
        .groupBy(utc_date("start_date").alias("call_day"))
        .agg(
            F.count("*").alias("calls"),
            # Hash first: the sketch ignores empty strings, which must count as a phone number.
            F.hll_sketch_agg(F.xxhash64("phone_number"), precision).alias("phones"),
        )
    )
    # An unpartitioned window is safe here: there is only one row per day.
    day_window = Window.orderBy(F.unix_date("call_day"))
    frame_starts = {
        "callers_day": 0,
        "callers_7d": -6,
        "callers_to_date": Window.unboundedPreceding,
    }
    estimates = {
        name: F.hll_sketch_estimate(
            F.hll_union_agg("phones").over(day_window.rangeBetween(start, 0))
        )
        for name, start in frame_starts.items()
    }
    return daily_sketches.withColumns(estimates).drop("phones")


def estimate_duration_quantiles(calls: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate duration quantiles per routing group and result, with rank error up to 1/`accuracy`."""
    duration = F.col("total_duration")
    valid_calls = calls.filter((duration >= 0) & is_finite(duration))
    quantiles = F.percentile_approx(duration, list(QUANTILES.values()), accuracy)
    return (
        deduplicate_calls(valid_calls, routing_group(), "ivr_result", duration)
        .groupBy(*STRATUM_COLUMNS)
        .agg(
            F.count("*").alias("calls"),
            *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def estimate_heavy_callers(calls: DataFrame, min_share: float = 0.0025) -> DataFrame:
    """Return known phones estimated to account for at least `min_share` of the calls.

    A frequent-items sketch tracks 40 / `min_share` phones, which bounds the error in each count
    to a tenth of that share.
    """
    known_phone_calls = deduplicate_calls(
        calls.filter(is_known(F.col("phone_number"))), "phone_number"
    )
    k = F.lit(int(2 / min_share))
    max_items_tracked = F.lit(int(40 / min_share))
    top_callers = F.call_function(
        "approx_top_k", F.col("phone_number"), k, max_items_tracked
    )
    return (
        known_phone_calls.agg(
            top_callers.alias("busiest"), F.count("*").alias("total_calls")
        )
        .select(
            F.inline("busiest").alias("phone_number", "estimated_calls"), "total_calls"
        )
        .filter(F.col("estimated_calls") >= F.col("total_calls") * min_share)
    )


def draw_stratified_sample(
    calls: DataFrame, one_in: int = 50, seed: int = 42
) -> DataFrame:
    """Sample exactly 1/`one_in` of the calls, rounded up, from each routing group and result.

    Each call id is hashed with the seed, and the calls with the lowest hashes are selected. Hashes
    are counted in 4,096 buckets per stratum, and only buckets containing selected calls are sorted.
    """
    hashed_calls = (
        deduplicate_calls(calls, routing_group(), "ivr_result")
        .withColumn("ticket", F.xxhash64(F.lit(seed), "ivr_id"))
        .withColumn("lot", F.shiftright("ticket", 64 - _BUCKET_BITS))
    )
    stratum_window = Window.partitionBy(*STRATUM_COLUMNS)
    preceding_count = F.sum("count").over(stratum_window.orderBy("lot")) - F.col(
        "count"
    )
    selected_buckets = (
        hashed_calls.groupBy(*STRATUM_COLUMNS, "lot")
        .count()
        .withColumn("stratum_calls", F.sum("count").over(stratum_window))
        .withColumn(
            "places", ceil_div(F.col("stratum_calls"), one_in) - preceding_count
        )
        .filter(F.col("places") > 0)
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(*STRATUM_COLUMNS, "lot").orderBy("ticket", "ivr_id")
    )
    return (
        lookup_join(
            hashed_calls,
            selected_buckets,
            [*STRATUM_COLUMNS, "lot"],
            "inner",
            nulls_match=True,
        )
        .withColumn("place", rank_in_bucket)
        .filter("place <= places")
        .select("ivr_id", *STRATUM_COLUMNS, "stratum_calls")
    )
