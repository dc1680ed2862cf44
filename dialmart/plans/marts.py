"""Full refresh of the detail and summary tables."""

from pyspark.sql import DataFrame, Row

from dialmart.calls.detail import flatten
from dialmart.calls.summary import count_rows_and_calls, summarise
from dialmart.sizing import limit_task_size
from dialmart.sources.datasets import CallTables
from dialmart.sources.schemas import DETAIL_SCHEMA, SUMMARY_SCHEMA
from dialmart.sources.warehouse import Table, Warehouse

DETAIL_TABLE = "ivr_detail"
SUMMARY_TABLE = "ivr_summary"


class DuplicateCallsError(RuntimeError):
    """The stored summary does not have exactly one row per call."""


def build_detail(warehouse: Warehouse, sources: CallTables) -> Table:
    """Create or truncate `ivr_detail`, then load it from the source tables."""
    detail = warehouse.table(DETAIL_TABLE, DETAIL_SCHEMA)
    detail.truncate()
    with limit_task_size(*sources):
        detail.insert(flatten(*sources), columns=DETAIL_SCHEMA.names)
    return detail


def build_summary(warehouse: Warehouse, sources: CallTables, **repeat_options) -> Table:
    """Create or truncate `ivr_summary`, load it, and check for duplicate calls.

    `repeat_options` are passed through to `summarise`.
    """
    summary = warehouse.table(SUMMARY_TABLE, SUMMARY_SCHEMA)
    with limit_task_size(*sources):
        reload_summary(summary, summarise(sources, **repeat_options))
    return summary


def reload_summary(summary: Table, df: DataFrame) -> Row:
    """Truncate and insert by position. Return the row and call counts, or raise if they differ."""
    summary.truncate()
    summary.insert(df)
    counts = get_summary_counts(summary)
    if counts.row_count != counts.call_count:
        raise DuplicateCallsError(
            f"{summary.name} has {counts.row_count} rows for {counts.call_count} calls"
        )
    return counts


def get_summary_counts(summary: Table) -> Row:
    """Return the table's current row count and distinct call count."""
    return count_rows_and_calls(summary.read()).first()
