"""Query entry points that compute individual call indicators from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from dialmart.calls import fixes, indicators, repeats
from dialmart.calls.records import deduplicate_calls, routing_group
from dialmart.calls.summary import with_summary_types
from dialmart.functions.numbers import register_sql_functions
from dialmart.sources.datasets import (
    read_call_tables,
    read_calls,
    read_modules,
    read_table,
)


def call_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated calls with string ids and durations rounded to whole seconds."""
    return with_summary_types(deduplicate_calls(read_calls(spark, data_dir)))


def call_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first known identity document (type and number) for each call that has one."""
    return _rename_call_id(
        indicators.get_identified_calls(read_call_tables(spark, data_dir), "document")
    )


def call_customer_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first known customer phone for each call that has one."""
    return _rename_call_id(
        indicators.get_identified_calls(read_call_tables(spark, data_dir), "phone")
    )


def call_billing_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first known billing account for each call that has one."""
    return _rename_call_id(
        indicators.get_identified_calls(read_call_tables(spark, data_dir), "account")
    )


def first_known_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every call with the first known document, phone and account from its steps."""
    return indicators.get_first_identities(read_call_tables(spark, data_dir))


def masiva_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each call with modules reached the mass-outage notice."""
    return _rename_call_id(
        indicators.compute_outage_flags(read_modules(spark, data_dir))
    )


def info_by_phone_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each call identified its customer by phone number."""
    tables = read_call_tables(spark, data_dir)
    return _rename_call_id(
        indicators.compute_lookup_flags(tables, ["info_by_phone_lg"])
    )


def info_by_dni_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each call identified its customer by identity document."""
    tables = read_call_tables(spark, data_dir)
    return _rename_call_id(indicators.compute_lookup_flags(tables, ["info_by_dni_lg"]))


def repeat_call_flags_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each call's phone number also called in the previous and next 24 hours."""
    return _rename_call_id(repeats.compute_repeat_flags(read_calls(spark, data_dir)))


def repeated_phone_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each call's phone number also called in the previous 24 hours."""
    return repeat_call_flags_24h(spark, data_dir).drop(repeats.CALLED_AFTER)


def cause_recall_phone_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each call's phone number called again in the next 24 hours."""
    return repeat_call_flags_24h(spark, data_dir).drop(repeats.CALLED_BEFORE)


def repeated_phone_24h_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both repeat flags as look-ahead flags, to match previously reported figures."""
    return _rename_call_id(
        repeats.compute_forward_only_flags(read_calls(spark, data_dir))
    )


def repeat_flag_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repeat flags changed by corrections, including those on uncorrected calls."""
    corrections = read_table(spark, data_dir, "ivr_call_fixes")
    return fixes.find_repeat_flag_changes(read_calls(spark, data_dir), corrections)


def _rename_call_id(rows: DataFrame) -> DataFrame:
    """Rename `ivr_id` to `calls_ivr_id` to match the detail table."""
    return rows.withColumnRenamed("ivr_id", "calls_ivr_id")
