"""Detect anomalous phone numbers, such as autodiallers, identity probing and stuck lines."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialmart.calls.indicators import DOCUMENT_LOOKUP, STEP_FAILED
from dialmart.calls.records import deduplicate_calls, get_module_visits
from dialmart.functions.conditions import all_not_null
from dialmart.functions.dates import HOUR, time_bucket
from dialmart.functions.text import is_known, looks_missing
from dialmart.operators.joins import lookup_join, union_all
from dialmart.scratch import checkpoint
from dialmart.sources.datasets import CallTables
from dialmart.sources.schemas import CALL_KEY, STEP_KEY

# Maps each per-phone signal to the reason reported when it is abnormally high.
SIGNALS = {
    "calls": "high_volume",
    "busiest_hour_calls": "burst_dialling",
    "night_calls": "night_dialling",
    "short_calls": "dropped_calls",
    "documents": "many_identities",
    "failed_document_lookups": "identity_guessing",
    "longest_journey": "stuck_in_menu",
}

_SHORT_CALL_THRESHOLD = timedelta(seconds=10)
_NIGHT_END_HOUR_UTC = 6


def score_phones(tables: CallTables, quantile: float = 0.99) -> DataFrame:
    """Return each known phone's signals, anomaly `score`, `is_unusual` flag and `reason`.

    Each signal's threshold is its `quantile` across all phones. The score is the largest log2
    ratio of signal to threshold, with add-one smoothing and a floor of 0. A score of 1 or more is
    flagged as unusual, and `reason` is set for any score above 0.
    """
    phone_signals = checkpoint(compute_phone_signals(tables))
    # Exact percentiles are cheap here: n calls produce fewer than sqrt(2n) distinct counts.
    thresholds = phone_signals.agg(
        *(F.percentile(name, quantile) for name in SIGNALS)
    ).first()
    top_signal = F.greatest(
        *(
            F.struct(
                F.log2((F.col(name) + 1) / ((threshold or 0) + 1)).alias("score"),
                F.lit(reason).alias("reason"),
            )
            for (name, reason), threshold in zip(SIGNALS.items(), thresholds)
        )
    )
    return phone_signals.withColumns(
        {
            "score": F.greatest(top_signal["score"], F.lit(0.0)),
            "is_unusual": top_signal["score"] >= 1,
            "reason": F.when(top_signal["score"] > 0, top_signal["reason"]),
        }
    )


def compute_phone_signals(tables: CallTables) -> DataFrame:
    """Compute the `SIGNALS` for each known phone number, ignoring duplicate rows."""
    phone = F.col("phone_number")
    calls = checkpoint(
        deduplicate_calls(
            tables.calls.filter(~looks_missing(phone)),
            phone,
            time_bucket("start_date", HOUR).alias("hour"),
            F.col("total_duration")
            .between(0, _SHORT_CALL_THRESHOLD.total_seconds())
            .alias("is_short"),
        )
    )

    def group_by_phone(df: DataFrame):
        return lookup_join(
            df, calls.select("ivr_id", phone), CALL_KEY, "inner"
        ).groupBy(phone)

    is_night = F.pmod("hour", 24) < _NIGHT_END_HOUR_UTC
    call_stats = (
        calls.groupBy(phone, "hour")
        .agg(F.count("*").alias("calls"), F.count_if("is_short").alias("short_calls"))
        .groupBy(phone)
        .agg(
            F.sum("calls").alias("calls"),
            F.max(F.when(all_not_null("hour"), F.col("calls"))).alias(
                "busiest_hour_calls"
            ),
            F.sum(F.when(is_night, F.col("calls"))).alias("night_calls"),
            F.sum("short_calls").alias("short_calls"),
        )
    )
    document = F.col("document_identification")
    documents = tables.steps.filter(is_known(document)).select("ivr_id", document)
    is_failure = (F.col("step_name") == DOCUMENT_LOOKUP) & (
        F.col("step_result") == STEP_FAILED
    )
    failed_lookups = tables.steps.filter(is_failure).select(*STEP_KEY).distinct()
    visit_counts = get_module_visits(tables.modules).groupBy("ivr_id").count()
    signal_dfs = [
        call_stats,
        group_by_phone(documents).agg(F.count_distinct(document).alias("documents")),
        group_by_phone(failed_lookups).agg(
            F.count("*").alias("failed_document_lookups")
        ),
        group_by_phone(visit_counts).agg(F.max("count").alias("longest_journey")),
    ]
    return (
        union_all(signal_dfs)
        .groupBy(phone)
        .agg(*(F.zeroifnull(F.max(name)).alias(name) for name in SIGNALS))
    )
