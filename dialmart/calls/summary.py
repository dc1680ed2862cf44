"""The summary table: one row per call, with all its indicators."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialmart.calls.indicators import (
    IDENTITIES,
    LOOKUP_FLAGS,
    identity_columns,
    compute_outage_flags,
    extract_step_attributes,
)
from dialmart.calls.records import routing_group
from dialmart.calls.repeats import CALLED_AFTER, CALLED_BEFORE, compute_repeat_flags
from dialmart.functions.dates import DAY
from dialmart.functions.numbers import decimal_text, round_to_bigint
from dialmart.operators.joins import with_attributes
from dialmart.sources.datasets import CallTables
from dialmart.sources.schemas import CALL_SCHEMA, CALL_KEY, SUMMARY_SCHEMA


def summarise(
    tables: CallTables,
    context_calls: DataFrame | None = None,
    forward_only: bool = False,
    horizon: timedelta = DAY,
    ignore_phones: Sequence[str] = (),
) -> DataFrame:
    """Compute the 20 summary columns for every call.

    Steps, modules and repeats are reduced to narrow rows and merged with the calls in a single
    aggregation. This avoids joins, shuffles the wide call columns only once, and never builds the
    detail table. `masiva_lg` is null for a call without modules.

    When `tables` holds a subset of calls, `context_calls` must include those calls and their
    neighbours in time. With `forward_only`, both repeat flags look ahead, as in legacy reports.
    The flags use a window of `horizon` and are always 0 for numbers in `ignore_phones`.
    """
    repeat_flags = compute_repeat_flags(
        tables.calls if context_calls is None else context_calls, horizon, ignore_phones
    )
    if forward_only:
        repeat_flags = repeat_flags.withColumn(CALLED_BEFORE, F.col(CALLED_AFTER))
    attributes = [
        extract_step_attributes(tables),
        compute_outage_flags(tables.modules),
        repeat_flags,
    ]
    return (
        with_attributes(tables.calls.select(*CALL_SCHEMA.names), attributes, CALL_KEY)
        .withColumns(identity_columns(*IDENTITIES))
        .fillna(0, list(LOOKUP_FLAGS))
        .withColumn("vdn_aggregation", routing_group())
        .transform(with_summary_types)
        .select(*SUMMARY_SCHEMA.names)
    )


def with_summary_types(calls: DataFrame) -> DataFrame:
    """Convert the call id to a string and round the duration to whole seconds."""
    return calls.withColumns(
        {
            "ivr_id": decimal_text(F.col("ivr_id")),
            "total_duration": round_to_bigint(F.col("total_duration")),
        }
    )


def count_rows_and_calls(df: DataFrame, id_column: str = "ivr_id") -> DataFrame:
    """Count rows and distinct call ids, which are equal exactly when ids are unique and non-null."""
    return df.agg(
        F.count("*").alias("row_count"), F.count_distinct(id_column).alias("call_count")
    )
