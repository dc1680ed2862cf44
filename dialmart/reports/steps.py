"""Step-level reports: failures, retries and the caller identification funnel."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialmart.calls.indicators import (
    DOCUMENT_LOOKUP,
    PHONE_LOOKUP,
    STEP_FAILED,
    STEP_OK,
    StepIndicator,
    aggregate_step_indicators,
    succeeded,
)
from dialmart.calls.records import get_module_visits
from dialmart.functions.conditions import all_not_null
from dialmart.operators.joins import with_attributes
from dialmart.operators.ordered import collapse_runs, position_block
from dialmart.operators.picks import top_per_group
from dialmart.sources.datasets import CallTables
from dialmart.sources.schemas import CALL_KEY, MODULE_KEY, STEP_SCHEMA, STEP_KEY


def rank_errors(modules: DataFrame, steps: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` most frequent failures per module, by step and error description."""
    error_columns = ("step_name", "step_description_error")
    error_counts = (
        steps.filter(F.col("step_result") == STEP_FAILED)
        .select(*STEP_SCHEMA.names)
        .distinct()
        .groupBy(*MODULE_KEY, *error_columns)
        .count()
        .join(get_module_visits(modules), list(MODULE_KEY))
        .groupBy("module_name", *error_columns)
        .agg(
            F.sum("count").alias("failures"), F.count_distinct("ivr_id").alias("calls")
        )
    )
    order_by = [F.desc("failures"), *error_columns]
    top_errors = top_per_group(
        error_counts, ["module_name"], order_by, top_n, "error_rank"
    )
    return top_errors.select(
        "module_name", "error_rank", *error_columns, "failures", "calls"
    )


def count_retry_runs(steps: DataFrame) -> DataFrame:
    """Count runs of consecutive attempts, and those ending in success, per step and run length."""
    attempt_key = (*STEP_KEY, "step_name")
    attempts = (
        steps.filter(all_not_null(*attempt_key))
        .groupBy(*attempt_key)
        .agg(F.bool_or(F.col("step_result") == STEP_OK).alias("succeeded"))
    )
    order_by = ["step_sequence", "step_name"]
    sequence_block = position_block("step_sequence")
    return (
        collapse_runs(attempts, MODULE_KEY, order_by, "step_name", sequence_block)
        .groupBy("step_name", "run_length")
        .agg(
            F.count("*").alias("runs"), F.count_if("succeeded").alias("succeeded_runs")
        )
    )


def build_identification_funnel(tables: CallTables) -> DataFrame:
    """Count calls identified by phone, then remaining calls identified by document, per segment."""
    indicators = {
        "phone_tried": StepIndicator(F.col("step_name") == PHONE_LOOKUP),
        "phone_ok": StepIndicator(succeeded(PHONE_LOOKUP)),
        "dni_tried": StepIndicator(F.col("step_name") == DOCUMENT_LOOKUP),
        "dni_ok": StepIndicator(succeeded(DOCUMENT_LOOKUP)),
    }
    lookup_flags = aggregate_step_indicators(tables.steps, tables.modules, indicators)
    not_identified_by_phone = F.col("phone_ok").isNull()
    return (
        with_attributes(
            tables.calls.select("ivr_id", "customer_segment"), [lookup_flags], CALL_KEY
        )
        .groupBy("customer_segment")
        .agg(
            F.count("*").alias("calls"),
            *(F.count_if(stage).alias(stage) for stage in ("phone_tried", "phone_ok")),
            *(
                F.count_if(not_identified_by_phone & F.col(stage)).alias(stage)
                for stage in ("dni_tried", "dni_ok")
            ),
        )
        .withColumn(
            "unidentified", F.col("calls") - F.col("phone_ok") - F.col("dni_ok")
        )
    )
