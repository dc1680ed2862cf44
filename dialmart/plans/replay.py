"""Build the legacy warehouse used by older reports, stage by stage in one database.

The legacy summary has one row per source call *row*, including duplicates, and both repeat flags
are forward-looking. Stages read only persisted tables, so they can be rerun or run in a later
session.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialmart.calls.detail import flatten, tables_in
from dialmart.calls.summary import count_rows_and_calls, summarise
from dialmart.functions.numbers import decimal_text, register_sql_functions
from dialmart.operators.joins import lookup_join
from dialmart.plans.loading import find_stored_sources
from dialmart.plans.marts import DETAIL_TABLE, SUMMARY_TABLE
from dialmart.sizing import adaptive_broadcasts_only, limit_task_size
from dialmart.sources.datasets import CallTables
from dialmart.sources.schemas import (
    BIGINT,
    DETAIL_SCHEMA,
    STRING,
    SUMMARY_SCHEMA,
    build_schema,
)
from dialmart.sources.warehouse import Warehouse

CHECK_TABLE = "ivr_summary_check"
_MISSPELT = "billig_account_id"
_CORRECT = "billing_account_id"


class StageOrderError(RuntimeError):
    """A stage was started before a stage it depends on."""


def fill_detail(warehouse: Warehouse) -> None:
    """Overwrite `ivr_detail`.

    A new table is created with its last column misspelt; an existing table keeps its column names.
    """
    existing = warehouse.find(DETAIL_TABLE)
    schema = (
        build_schema(DETAIL_SCHEMA[:-1], **{_MISSPELT: STRING})
        if existing is None
        else existing.schema
    )
    sources = _require_sources(warehouse)
    with limit_task_size(*sources):
        warehouse.table(DETAIL_TABLE, schema).overwrite(
            flatten(*sources).toDF(*schema.names)
        )


def correct_detail(warehouse: Warehouse) -> None:
    """Rename the misspelt column if it is still present."""
    if _MISSPELT in stored(warehouse, DETAIL_TABLE).columns:
        warehouse.rename_column(DETAIL_TABLE, _MISSPELT, _CORRECT)


def fill_summary(warehouse: Warehouse) -> None:
    """Truncate `ivr_summary` and reload it from the stored detail, modules and calls."""
    detail, (calls, modules, _) = stored(warehouse, DETAIL_TABLE), _require_sources(
        warehouse
    )
    if _CORRECT not in detail.columns:
        raise StageOrderError(f"{DETAIL_TABLE} still has the column {_MISSPELT}")
    per_call = summarise(
        tables_in(detail)._replace(modules=modules), calls, forward_only=True
    )
    call_ids = calls.select(decimal_text(F.col("ivr_id")).alias("ivr_id"))
    summary = warehouse.table(SUMMARY_TABLE, SUMMARY_SCHEMA)
    summary.truncate()
    with limit_task_size(detail, calls, modules), adaptive_broadcasts_only(
        warehouse.spark
    ):
        summary.insert(
            lookup_join(call_ids, per_call, ["ivr_id"], "inner", nulls_match=True)
        )


def count_summary(warehouse: Warehouse) -> None:
    """Write the summary's row and distinct id counts to `ivr_summary_check`. They may differ."""
    schema = build_schema(total_registros=BIGINT, llamadas_unicas=BIGINT)
    summary = stored(warehouse, SUMMARY_TABLE)
    counts = count_rows_and_calls(summary)
    with limit_task_size(summary):
        warehouse.table(CHECK_TABLE, schema).overwrite(counts.toDF(*schema.names))


def store_functions(warehouse: Warehouse) -> None:
    """Register `clean_integ` in the database for the lifetime of the session's catalog."""
    register_sql_functions(warehouse.spark, warehouse.database)


# Stages that run after the source tables are loaded, in execution order.
LATER_STAGES = {
    "detail": fill_detail,
    "rename": correct_detail,
    "summary": fill_summary,
    "check": count_summary,
    "function": store_functions,
}


def stored(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a table built by an upstream stage, raising `StageOrderError` if it is missing."""
    df = warehouse.find(name)
    if df is None:
        raise StageOrderError(f"{name} has not been built yet")
    return df


def _require_sources(warehouse: Warehouse) -> CallTables:
    sources = find_stored_sources(warehouse)
    if not sources:
        raise StageOrderError("the source tables have not been loaded yet")
    return sources
