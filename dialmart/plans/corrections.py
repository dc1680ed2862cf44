"""Maintain the warehouse tables for corrected calls and their version history."""

from datetime import timedelta

from pyspark.sql import DataFrame

from dialmart.calls.fixes import (
    CORRECTED_CALL_SCHEMA,
    calls_to_states,
    fixes_to_states,
    get_latest_states,
    build_version_history,
)
from dialmart.calls.records import call_id_layout
from dialmart.functions.dates import DAY
from dialmart.operators.joins import having_match
from dialmart.sources.partitioned import PartitionedTable
from dialmart.sources.schemas import CALL_KEY
from dialmart.sources.warehouse import Table, Warehouse


def get_corrected_calls_table(
    warehouse: Warehouse, name: str = "ivr_calls_corrected", span: timedelta = DAY
) -> PartitionedTable:
    """Return the corrected calls table, partitioned by id since fixes can change dates but not ids."""
    return PartitionedTable(
        warehouse, name, CORRECTED_CALL_SCHEMA, call_id_layout(span=span)
    )


def merge_fixes(
    target_table: PartitionedTable, calls: DataFrame, fixes: DataFrame
) -> None:
    """Upsert exported calls and fixes. The merge is idempotent and order-independent."""
    incoming = calls_to_states(calls).unionByName(fixes_to_states(fixes))
    existing = having_match(target_table.read_beside(incoming), incoming, CALL_KEY)
    merged = get_latest_states(incoming.unionByName(existing)).select(existing.columns)
    target_table.upsert(merged.exceptAll(existing), CALL_KEY)


def build_history(warehouse: Warehouse, calls: DataFrame, fixes: DataFrame) -> Table:
    """Store every version of every call, so that past reports can be reproduced."""
    versions = build_version_history(calls, fixes)
    history = warehouse.table("ivr_call_history", versions.schema)
    history.overwrite(versions)
    return history
