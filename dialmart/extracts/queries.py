"""Extract queries over a data directory: table loads, filters, joins, aggregations and casts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialmart.academy.tables import PAYMENTS, read_staged
from dialmart.calls.indicators import (
    DOCUMENT_LOOKUP,
    IDENTITIES,
    PHONE_LOOKUP,
    STEP_FAILED,
    STEP_OK,
    STEP_ORDER,
    get_identified_calls,
    compute_outage_flags,
    succeeded,
)
from dialmart.calls.records import (
    GROUP_BY_PREFIX,
    deduplicate_calls,
    get_exit_modules,
    routing_group,
)
from dialmart.calls.summary import count_rows_and_calls
from dialmart.functions.aggregates import all_known, any_match, first_known
from dialmart.functions.dates import DAY, HOUR, date_id, shift_time
from dialmart.functions.numbers import clean_integer, decimal_text, round_to_bigint
from dialmart.operators.joins import union_all, with_attributes, with_children
from dialmart.operators.proximity import flag_events_in_band
from dialmart.plans.loading import attach_sources
from dialmart.plans.marts import DETAIL_TABLE, build_detail
from dialmart.scratch import checkpoint
from dialmart.sources.datasets import (
    read_call_tables,
    read_calls,
    read_modules,
    read_steps,
    read_table,
)
from dialmart.sources.schemas import (
    BIGINT,
    CALL_SCHEMA,
    CALL_KEY,
    MODULE_SCHEMA,
    MODULE_KEY,
    STEP_SCHEMA,
    STEP_KEY,
    STRING,
    TIMESTAMP,
    conform_to_schema,
    build_schema,
)
from dialmart.sources.warehouse import Warehouse

FIX_LOG_SCHEMA = build_schema(
    fix_id=STRING, fixed_at=TIMESTAMP, is_deletion=BIGINT, phone_number=STRING
)


def named_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the calls as a catalog table and read it by name."""
    return attach_sources(Warehouse.scratch(spark), data_dir).calls


def typed_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all staged payments into a table with the declared schema, without validation."""
    table = Warehouse.scratch(spark).table(PAYMENTS.name, PAYMENTS.schema)
    table.overwrite(PAYMENTS.with_stored_values(read_staged(spark, data_dir, PAYMENTS)))
    return table.read()


def calls_without_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a shareable calls table by inserting only the listed columns, leaving the rest null."""
    shared_cols = ["start_date", "end_date", "ivr_id", "vdn_label", "ivr_result"]
    table = Warehouse.scratch(spark).table("ivr_calls", CALL_SCHEMA)
    table.insert(read_calls(spark, data_dir).select(*shared_cols), columns=shared_cols)
    return table.read()


def stored_modules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the export timestamp and insert the modules into their table by column position."""
    table = Warehouse.scratch(spark).table("ivr_modules", MODULE_SCHEMA)
    table.insert(read_modules(spark, data_dir).drop("exported_at"))
    return table.read()


def reloaded_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw calls into a table, then truncate it and reload it with deduplicated calls."""
    calls_df = read_calls(spark, data_dir)
    table = Warehouse.scratch(spark).table("ivr_calls", CALL_SCHEMA)
    table.overwrite(calls_df)
    table.truncate()
    table.insert(deduplicate_calls(calls_df))
    return table.read()


def steps_with_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the steps where both the document type and number are known."""
    document_cols = IDENTITIES["document"]
    return (
        read_steps(spark, data_dir)
        .filter(all_known(document_cols))
        .select(*STEP_KEY, *document_cols)
    )


def slow_failed_modules(
    spark: SparkSession, data_dir: str, seconds: int = 30
) -> DataFrame:
    """Return unsuccessful modules lasting at least `seconds`, excluding a call's first module."""
    return read_modules(spark, data_dir).filter(
        (F.col("module_result") != STEP_OK)
        & (F.col("module_sequece") > 1)
        & (F.col("module_duration") >= seconds)
    )


def promptly_exported_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the call rows exported between the end of the call and an hour later, inclusive."""
    is_on_time = F.col("exported_at").between(
        F.col("end_date"), shift_time("end_date", HOUR)
    )
    return (
        read_calls(spark, data_dir)
        .filter(is_on_time)
        .select("ivr_id", "end_date", "exported_at")
    )


def routing_group_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each routing group's call count and share of all calls."""
    return spark.sql(
        """
        WITH per_group AS (SELECT vdn_aggregation, count(*) AS calls FROM {calls} GROUP BY ALL),
             overall AS (SELECT sum(calls) AS calls FROM per_group)
        SELECT *, calls / (SELECT calls FROM overall) AS share FROM per_group
        """,
        calls=deduplicate_calls(read_calls(spark, data_dir), routing_group()),
    )


def calls_with_modules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join call rows to their modules; a call without modules keeps one row."""
    calls_df = read_calls(spark, data_dir).select(
        "ivr_id", "phone_number", "start_date"
    )
    return with_children(
        calls_df, read_modules(spark, data_dir).select(*MODULE_SCHEMA.names), CALL_KEY
    )


def modules_with_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join module rows to their steps; a module without steps keeps one row."""
    modules_df = read_modules(spark, data_dir).select(*MODULE_KEY, "module_name")
    return with_children(
        modules_df, read_steps(spark, data_dir).select(*STEP_SCHEMA.names), MODULE_KEY
    )


def quick_redials(spark: SparkSession, data_dir: str, minutes: int = 30) -> DataFrame:
    """Flag whether the same number also called within `minutes` before, and after, each call."""
    calls_df = deduplicate_calls(
        read_calls(spark, data_dir), "phone_number", "start_date"
    )
    zero = timedelta(0)
    max_gap = timedelta(minutes=minutes)
    for flag_col, bounds in {
        "is_redial": (-max_gap, zero),
        "was_redialled": (zero, max_gap),
    }.items():
        checkpointed_df = checkpoint(calls_df)
        calls_df = flag_events_in_band(
            checkpointed_df, ["phone_number"], "start_date", "ivr_id", bounds, flag_col
        )
    return calls_df


def call_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call's result, exit module, outage flag and account, null where missing."""
    tables = read_call_tables(spark, data_dir)
    accounts_df = get_identified_calls(tables, "account")
    attribute_dfs = [
        get_exit_modules(tables.modules),
        compute_outage_flags(tables.modules),
        accounts_df,
    ]
    return with_attributes(
        tables.calls.select("ivr_id", "ivr_result"), attribute_dfs, CALL_KEY
    )


def first_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first error description and its step for each call id that has one."""
    error_cols = ["step_name", "step_description_error"]
    error_steps_df = read_steps(spark, data_dir).filter(all_known(error_cols))
    first_errors_df = error_steps_df.groupBy("ivr_id").agg(
        first_known(error_cols, STEP_ORDER).alias("first")
    )
    return first_errors_df.select("ivr_id", "first.*")


def lookup_successes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the successful phone lookup and document lookup step rows per call id."""
    steps_by_call = read_steps(spark, data_dir).groupBy("ivr_id")
    return steps_by_call.agg(
        F.count_if(succeeded(PHONE_LOOKUP)).alias("by_phone"),
        F.count_if(succeeded(DOCUMENT_LOOKUP)).alias("by_document"),
    )


def failure_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each call id with 1 if any of its steps failed, otherwise 0."""
    has_failure = any_match(F.col("step_result") == STEP_FAILED).alias("has_failure")
    return read_steps(spark, data_dir).groupBy("ivr_id").agg(has_failure)


def source_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and distinct call ids in each source table."""
    return union_all(
        count_rows_and_calls(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in read_call_tables(spark, data_dir).by_name().items()
    )


def call_routing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routing group of each call."""
    return deduplicate_calls(read_calls(spark, data_dir), "vdn_label", routing_group())


def label_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count call rows per VDN label and flag which routing prefixes the label starts with."""
    label = F.col("vdn_label")
    prefix_flags = {
        f"starts_{prefix.lower()}": label.startswith(prefix)
        for prefix in GROUP_BY_PREFIX
    }
    label_counts_df = (
        read_calls(spark, data_dir).groupBy(label).agg(F.count("*").alias("row_count"))
    )
    return label_counts_df.withColumns(prefix_flags)


def call_date_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC start and end dates of each call row as yyyyMMdd integer keys."""
    date_keys = (
        date_id(name).alias(f"{name}_id") for name in ("start_date", "end_date")
    )
    return read_calls(spark, data_dir).select("ivr_id", *date_keys)


def look_back_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start of each call row's 24-hour look-back window for detecting repeat calls."""
    window_start = shift_time("start_date", -DAY).alias("look_back_from")
    return read_calls(spark, data_dir).select("ivr_id", "start_date", window_start)


def look_ahead_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end of each call row's 24-hour look-ahead window for detecting follow-up calls."""
    window_end = shift_time("start_date", DAY).alias("look_ahead_to")
    return read_calls(spark, data_dir).select("ivr_id", "start_date", window_end)


def call_id_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each numeric call id to its string form, the join key between detail and summary."""
    ids_df = read_calls(spark, data_dir).select("ivr_id").distinct()
    return ids_df.withColumn("id_text", decimal_text(F.col("ivr_id")))


def whole_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call row's duration, both raw and rounded to whole seconds as in the summary."""
    seconds = round_to_bigint(F.col("total_duration")).alias("whole_seconds")
    return read_calls(spark, data_dir).select("ivr_id", "total_duration", seconds)


def fix_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the corrections to the summary table's conventions: a string id and a 1/0 flag."""
    return conform_to_schema(
        read_table(spark, data_dir, "ivr_call_fixes"), FIX_LOG_SCHEMA
    )


def filled_module_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each module row's sequence number and duration, replacing nulls with -999999."""
    filled_cols = (
        clean_integer(F.col(n)).alias(n) for n in ("module_sequece", "module_duration")
    )
    return read_modules(spark, data_dir).select("ivr_id", *filled_cols)
