"""Warehouse jobs that read a data directory and write to `warehouse` or a scratch warehouse."""

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialmart.calls.fixes import get_calls_as_of, drop_deleted_calls
from dialmart.calls.summary import summarise
from dialmart.plans import corrections, loading, marts, replay, star
from dialmart.plans.full_run import run_warehouse
from dialmart.quality.delivery import profile_columns
from dialmart.scratch import checkpoint, materialise
from dialmart.sizing import (
    adaptive_broadcasts_only,
    eager_shuffle_cleanup,
    limit_task_size,
)
from dialmart.sources.datasets import (
    CallTables,
    read_call_tables,
    read_calls,
    read_table,
)
from dialmart.sources.lines import validate_lines
from dialmart.sources.schemas import (
    BIGINT,
    CALL_SCHEMA,
    SOURCE_SCHEMAS,
    STRING,
    SUMMARY_SCHEMA,
    create_literal_df,
    build_schema,
)
from dialmart.sources.warehouse import Warehouse

# Initial load cutoff: a table's first build uses the rows exported before this timestamp.
LAST_BUILD = datetime(2024, 4, 1, tzinfo=timezone.utc)
REPLAY_STAGES = ("load", *replay.LATER_STAGES)


def load_source_tables(
    spark: SparkSession,
    data_dir: str,
    input_format: str = "parquet",
    warehouse: Warehouse | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Load calls, modules and steps from `<table>.parquet` or `<table>.csv`, and profile them."""
    warehouse = warehouse or Warehouse.scratch(spark)
    loading.load_files(
        warehouse, _source_files(data_dir, input_format), input_format, multi_line
    )
    sources = loading.read_source_tables(warehouse).each(lambda df: df.drop("line_id"))
    with limit_task_size(*sources), eager_shuffle_cleanup(spark):
        return materialise(profile_columns(sources))


def load_call_files(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Parse raw call lines into the typed calls table and quarantine the invalid ones."""
    warehouse = warehouse or Warehouse.scratch(spark)
    lines = read_table(spark, data_dir, "ivr_file_lines")
    loading.load_lines(
        warehouse, lines.filter(F.col("source_table") == "ivr_calls"), ["ivr_calls"]
    )
    return warehouse.read("ivr_calls").select("line_id", *CALL_SCHEMA.names)


def file_line_rejects(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine invalid raw lines and return them with their rejection reasons."""
    validated = validate_lines(read_table(spark, data_dir, "ivr_file_lines"))
    quarantine = loading.quarantine_lines(
        warehouse or Warehouse.scratch(spark), validated
    )
    return quarantine.read().drop("line_text")


def ivr_detail(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the detail table by joining calls, modules and steps and adding date keys.

    Reads the warehouse's source tables, falling back to `data_dir` for any that are not loaded.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    return marts.build_detail(
        warehouse, loading.attach_sources(warehouse, data_dir)
    ).read()


def ivr_summary(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    forward_only: bool = False,
    horizon_hours: float = 24,
    ignore_phones: Sequence[str] = (),
) -> DataFrame:
    """Build the summary table: one row per call with its routing group, customer and five flags.

    Reads the warehouse's source tables, falling back to `data_dir` for any that are not loaded.
    """
    if warehouse:
        sources = loading.deduplicate_calls(loading.attach_sources(warehouse, data_dir))
    else:
        warehouse = Warehouse.scratch(spark)
        sources = read_call_tables(spark, data_dir)
    horizon = timedelta(hours=horizon_hours)
    return marts.build_summary(
        warehouse,
        sources,
        forward_only=forward_only,
        horizon=horizon,
        ignore_phones=ignore_phones,
    ).read()


def warehouse_script_replay(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    input_format: str = "parquet",
    stages: Sequence[str] = REPLAY_STAGES,
) -> DataFrame:
    """Run the selected stages of the legacy warehouse build and return its summary."""
    if unknown_stages := set(stages) - set(REPLAY_STAGES):
        raise ValueError(
            f"the stages are {REPLAY_STAGES}, not {sorted(unknown_stages)}"
        )
    warehouse = warehouse or Warehouse.scratch(spark)
    if "load" in stages:
        loading.load_files(
            warehouse, _source_files(data_dir, input_format), input_format
        )
    for name, run_stage in replay.LATER_STAGES.items():
        if name in stages:
            run_stage(warehouse)
    return warehouse.table(marts.SUMMARY_TABLE, SUMMARY_SCHEMA).read()


def call_star_schema(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the call fact table with date, caller, service and profile dimensions."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return star.build_star_schema(warehouse, read_calls(spark, data_dir)).read()


def summary_duplicate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show that duplicates from loading the summary twice are detected, and removed by a reload."""
    summary = Warehouse.scratch(spark).table(marts.SUMMARY_TABLE, SUMMARY_SCHEMA)
    sources = read_call_tables(spark, data_dir)
    stage_counts = []
    with limit_task_size(*sources):
        summary_df = materialise(summarise(sources))
        for stage in ("first_load", "second_load"):
            summary.insert(summary_df)
            stage_counts.append((stage, *marts.get_summary_counts(summary)))
        stage_counts.append(("reload", *marts.reload_summary(summary, summary_df)))
    schema = build_schema(stage=STRING, total_registros=BIGINT, llamadas_unicas=BIGINT)
    has_duplicates = F.col("total_registros") != F.col("llamadas_unicas")
    return create_literal_df(spark, schema, stage_counts).withColumn(
        "has_duplicates", has_duplicates
    )


def warehouse_full_run(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the full warehouse from raw lines and return the row and call counts per table."""
    lines = read_table(spark, data_dir, "ivr_file_lines")
    return run_warehouse(lines, warehouse or Warehouse.scratch(spark))


def merge_call_fixes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge updates, inserts and deletes into the calls table."""
    corrected = corrections.get_corrected_calls_table(
        warehouse or Warehouse.scratch(spark)
    )
    fixes = read_table(spark, data_dir, "ivr_call_fixes")
    corrections.merge_fixes(corrected, read_calls(spark, data_dir), fixes)
    return drop_deleted_calls(corrected.read())


def call_fix_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store every version of each call with its validity period (SCD Type 2)."""
    calls = read_calls(spark, data_dir)
    fixes = read_table(spark, data_dir, "ivr_call_fixes")
    return corrections.build_history(
        warehouse or Warehouse.scratch(spark), calls, fixes
    ).read()


def calls_as_of(
    spark: SparkSession, data_dir: str, instant: datetime = LAST_BUILD
) -> DataFrame:
    """Return a point-in-time snapshot of the merged calls table, for reproducing past reports."""
    fixes = read_table(spark, data_dir, "ivr_call_fixes")
    return get_calls_as_of(read_calls(spark, data_dir), fixes, instant)


def _source_files(data_dir: str, input_format: str) -> dict[str, str]:
    return {name: f"{data_dir}/{name}.{input_format}" for name in SOURCE_SCHEMAS}
