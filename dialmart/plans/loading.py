"""Load files into the typed source tables."""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialmart.operators.picks import latest_per_key
from dialmart.session import run_concurrently
from dialmart.sources.datasets import CallTables, get_table_path
from dialmart.sources.files import read_files
from dialmart.sources.lines import (
    REJECTED_LINE_SCHEMA,
    get_accepted_rows,
    validate_lines,
    get_rejected_lines,
)
from dialmart.sources.schemas import (
    BIGINT,
    CALL_KEY,
    DELIVERED_SCHEMAS,
    SOURCE_SCHEMAS,
    STRING,
    build_schema,
)
from dialmart.sources.staging import StagedChange
from dialmart.sources.warehouse import Table, Warehouse

QUARANTINE_TABLE = "quarantine"

# Both loaders write to the same tables. Rows parsed from raw lines have no `exported_at`; instead
# they have a `line_id` that traces back to the source file.
LOADED_TABLES = {
    **{
        name: build_schema(DELIVERED_SCHEMAS[name], line_id=BIGINT)
        for name in SOURCE_SCHEMAS
    },
    QUARANTINE_TABLE: REJECTED_LINE_SCHEMA,
}


def read_source_tables(warehouse: Warehouse) -> CallTables:
    """Read `ivr_calls`, `ivr_modules` and `ivr_steps` from the warehouse by name."""
    return CallTables(*map(warehouse.read, SOURCE_SCHEMAS))


def find_stored_sources(warehouse: Warehouse) -> CallTables | None:
    """Return the source tables if all three have been loaded (in any session), otherwise None."""
    return (
        read_source_tables(warehouse) if not _find_unloaded_tables(warehouse) else None
    )


def attach_sources(warehouse: Warehouse, data_dir: str) -> CallTables:
    """Return the source tables, attaching unloaded ones as views over Parquet in `data_dir`."""
    attach_tasks = [
        partial(
            warehouse.attach,
            name,
            DELIVERED_SCHEMAS[name],
            get_table_path(data_dir, name),
        )
        for name in _find_unloaded_tables(warehouse)
    ]
    run_concurrently(warehouse.spark, attach_tasks)
    return read_source_tables(warehouse)


def deduplicate_calls(sources: CallTables) -> CallTables:
    """Deduplicate calls loaded from raw lines, which may conflict, keeping the latest line."""
    calls = sources.calls
    is_raw = F.col("line_id").isNotNull()
    if "line_id" not in calls.columns:
        return sources
    latest = latest_per_key(calls.filter(is_raw), CALL_KEY, ["line_id"])
    return sources._replace(calls=calls.filter(~is_raw).unionByName(latest))


def get_stage_log(warehouse: Warehouse) -> Table:
    """Return the log of stages finished by a full run. Loading the sources truncates it."""
    return warehouse.table(
        "finished_stages", build_schema(input_fingerprint=STRING, stage=STRING)
    )


def load_files(
    warehouse: Warehouse,
    paths: Mapping[str, str],
    file_format: str,
    multi_line: bool = True,
) -> None:
    """Load each table in `paths` from its CSV or Parquet files.

    All files are parsed before any table is written, so a malformed record changes nothing.
    """
    staged_load = _staged_file_load(warehouse)
    staged_load.finish()
    read = partial(
        read_files, warehouse.spark, file_format=file_format, multi_line=multi_line
    )
    staged_load.apply(
        {name: read(path, DELIVERED_SCHEMAS[name]) for name, path in paths.items()}
    )


def load_lines(
    warehouse: Warehouse,
    lines: DataFrame,
    tables: Iterable[str] = tuple(SOURCE_SCHEMAS),
) -> None:
    """Load valid raw lines into the source tables and quarantine the invalid ones.

    The tables are overwritten, so the load is idempotent.
    """
    _staged_file_load(warehouse).finish()
    validated = validate_lines(lines)
    accepted = {name: get_accepted_rows(validated, name) for name in tables}
    run_concurrently(
        warehouse.spark,
        [
            partial(_replace, warehouse, **accepted),
            partial(quarantine_lines, warehouse, validated),
        ],
    )


def quarantine_lines(warehouse: Warehouse, judged: DataFrame) -> Table:
    """Overwrite the quarantine table with each rejected line's location, text and reason."""
    quarantine = warehouse.table(QUARANTINE_TABLE, REJECTED_LINE_SCHEMA)
    quarantine.overwrite(get_rejected_lines(judged))
    return quarantine


def _staged_file_load(warehouse: Warehouse) -> StagedChange:
    return StagedChange(warehouse, "source_files", partial(_replace, warehouse))


def _replace(warehouse: Warehouse, **frames: DataFrame) -> None:
    def overwrite_table(name: str, df: DataFrame) -> None:
        missing_columns = set(LOADED_TABLES[name].names) - set(df.columns)
        warehouse.detach(name)
        table = warehouse.table(name, LOADED_TABLES[name])
        table.overwrite(df.withColumns(dict.fromkeys(missing_columns, F.lit(None))))

    stage_log = get_stage_log(warehouse)
    if stage_log.read().inputFiles():
        stage_log.truncate()
    run_concurrently(
        warehouse.spark, [partial(overwrite_table, *item) for item in frames.items()]
    )


def _find_unloaded_tables(warehouse: Warehouse) -> list[str]:
    _staged_file_load(warehouse).finish()
    return [
        n
        for n in SOURCE_SCHEMAS
        if warehouse.kind(n) == "VIEW" or warehouse.find(n) is None
    ]
