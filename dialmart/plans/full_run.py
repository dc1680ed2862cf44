"""Full warehouse build from raw lines: source tables, quarantine, detail and summary."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialmart.calls.summary import count_rows_and_calls
from dialmart.operators.joins import union_all
from dialmart.plans.loading import (
    LOADED_TABLES,
    QUARANTINE_TABLE,
    load_lines,
    deduplicate_calls,
    read_source_tables,
    get_stage_log,
)
from dialmart.plans.marts import (
    DETAIL_TABLE,
    SUMMARY_TABLE,
    build_detail,
    build_summary,
)
from dialmart.sources.schemas import DETAIL_SCHEMA, SOURCE_SCHEMAS, SUMMARY_SCHEMA
from dialmart.sources.warehouse import Warehouse


def run_warehouse(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Build every table from `lines` and return the row and call counts per table.

    Each stage overwrites its own tables and is then recorded in `finished_stages`. A rerun on the
    same input resumes after the last finished stage; different input triggers a full rebuild.
    """
    for name, schema in {
        **LOADED_TABLES,
        DETAIL_TABLE: DETAIL_SCHEMA,
        SUMMARY_TABLE: SUMMARY_SCHEMA,
    }.items():
        warehouse.detach(name)
        warehouse.table(name, schema)
    stages = {
        "sources": partial(load_lines, warehouse, lines),
        "detail": partial(_run_detail_stage, warehouse),
        "summary": partial(_run_summary_stage, warehouse),
    }
    fingerprint = _fingerprint(lines)
    stage_log = get_stage_log(warehouse)
    finished_stages = {
        row.stage
        for row in stage_log.read().collect()
        if row.input_fingerprint == fingerprint
    }
    if not finished_stages:
        stage_log.truncate()
    for stage, run_stage in stages.items():
        if stage not in finished_stages:
            run_stage()
            stage_log.insert_values(fingerprint, stage)
    return get_table_sizes(warehouse)


def get_table_sizes(warehouse: Warehouse) -> DataFrame:
    """Count rows and distinct call ids per stored table. Quarantined lines have no call id."""
    id_columns = dict.fromkeys([*SOURCE_SCHEMAS, SUMMARY_TABLE], "ivr_id")
    id_columns[DETAIL_TABLE] = "calls_ivr_id"
    sizes = {
        name: count_rows_and_calls(warehouse.read(name), key)
        for name, key in id_columns.items()
    }
    sizes[QUARANTINE_TABLE] = warehouse.read(QUARANTINE_TABLE).agg(
        F.count("*").alias("row_count")
    )
    return union_all(
        df.select(F.lit(name).alias("table_name"), "*") for name, df in sizes.items()
    )


def _run_detail_stage(warehouse: Warehouse) -> None:
    build_detail(warehouse, read_source_tables(warehouse))


def _run_summary_stage(warehouse: Warehouse) -> None:
    build_summary(warehouse, deduplicate_calls(read_source_tables(warehouse)))


def _fingerprint(lines: DataFrame) -> str:
    """Return an order-independent fingerprint of the lines. Relies on `line_id` being unique."""
    count, checksum = lines.agg(
        F.count("*"), F.bit_xor(F.xxhash64(*lines.columns))
    ).first()
    return f"{count}:{checksum}"
