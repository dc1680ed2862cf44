"""Tests for warehouse batch jobs: expected results, idempotency and restart recovery."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from dialmart.calls.fixes import drop_deleted_calls
from dialmart.calls.repeats import REPEAT_FLAGS, with_repeat_flags
from dialmart.calls.summary import summarise
from dialmart.plans import corrections, loading, marts, queries, replay, sql, star
from dialmart.sources.datasets import read_call_tables, read_calls, read_table
from dialmart.sources.files import write_files
from dialmart.sources.schemas import MODULE_SCHEMA, STEP_SCHEMA, SUMMARY_SCHEMA
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    data_dir,
    seen_from_a_new_catalog,
    write_data_dir,
)

BY_PHONE = "CUSTOMERINFOBYPHONE.TX"
BY_DOCUMENT = "CUSTOMERINFOBYDNI.TX"


@pytest.fixture(scope="module")
def worked_example(spark, tmp_path_factory):
    calls = [
        (1, "A", "ATC_X", at(), 2.5),
        (2, "A", "TECH", at(days=1), 2.4),
        (3, "A", "ABSORPTION", at(days=2, microseconds=1), 2.7),
        (4, "B", "ABSORPTION_2", at(days=4), 10),
        (5, "B", "atc_x", at(days=4), None),
        (6, None, None, at(days=5), 10),
        (7, None, "XATC", at(days=5, hours=1), 10),
        (8, "A", "OTHER", None, 10),
        (12345678, "UNKNOWN", "ATC", at(days=28, seconds=-30), 10),
        (1672531200.25, "UNKNOWN", "TECH_X", at(days=28, hours=8), 10),
    ]
    modules = [
        (1, 1, "MENU"),
        (1, 2, "AVERIA_MASIVA"),
        (2, 1, "AVERIA MASIVA"),
        (3, 1, None),
    ]
    modules += [(4, 1, "MENU"), (5, None, "AVERIA_MASIVA"), (99, 1, "AVERIA_MASIVA")]
    steps = [
        (1, 1, 1, BY_PHONE, "OK", None, "UNKNOWN", "UNKNOWN", "699", "UNKNOWN"),
        (1, 1, 2, BY_DOCUMENT, "NOK", None, "NIE", "A1", "611", "B9"),
        (1, 2, 1, "MENU.TX", "OK", None, "DNI", "Z9", "DESCONOCIDO", "B1"),
        (2, 1, 1, BY_DOCUMENT, "OK", None, "DNI", "DESCONOCIDO", None, "unknown"),
        (2, 1, 2, BY_PHONE, "ok", None, "UNKNOWN", "Y5", "UNKNOWN", "UNKNOWN"),
        (4, 2, 1, BY_PHONE, "OK", None, "DNI", "K4", "644", "B4"),
    ]
    call_columns = (
        "ivr_id",
        "phone_number",
        "vdn_label",
        "start_date",
        "total_duration",
    )
    tables = {
        "ivr_calls": [dict(zip(call_columns, row)) for row in calls],
        "ivr_modules": [dict(zip(MODULE_SCHEMA.names, row)) for row in modules],
        "ivr_steps": [dict(zip(STEP_SCHEMA.names, row)) for row in steps],
    }
    return read_call_tables(
        spark, write_data_dir(tmp_path_factory.mktemp("example"), tables)
    )


def test_forward_only_summary_has_two_look_ahead_flags(worked_example):
    flagged_df = summarise(worked_example, forward_only=True).filter(
        F.greatest(*REPEAT_FLAGS) == 1
    )
    expected = [(ivr_id, 1, 1) for ivr_id in ("1", "4", "5", "12345678")]
    assert_same_rows(flagged_df.select("ivr_id", *REPEAT_FLAGS), expected)


def test_ignored_phones_are_not_flagged_as_repeats(worked_example):
    flags_df = with_repeat_flags(worked_example.calls, ignore_phones=["UNKNOWN", "B"])
    assert_same_rows(
        flags_df.filter(F.greatest(*REPEAT_FLAGS) == 1).select("ivr_id"), [(1,), (2,)]
    )


def test_reload_summary_raises_on_duplicate_ids(warehouse, worked_example):
    df = summarise(worked_example)
    with pytest.raises(marts.DuplicateCallsError, match="20 rows for 10 calls"):
        marts.reload_summary(warehouse.table("summary", SUMMARY_SCHEMA), df.union(df))


def test_csv_load_is_idempotent(spark, warehouse, awkward_dir, tmp_path):
    sources = read_call_tables(spark, awkward_dir).by_name()
    for name, df in sources.items():
        write_files(df, str(tmp_path / f"{name}.csv"), "csv")
    for _ in range(2):
        queries.load_source_tables(spark, str(tmp_path), "csv", warehouse)
    for name, df in sources.items():
        assert_same_rows(
            warehouse.read(name), df.withColumn("line_id", F.lit(None).cast("long"))
        )


@pytest.fixture
def example_files(worked_example, tmp_path):
    for name, df in worked_example.by_name().items():
        write_files(df, str(tmp_path / f"{name}.csv"), "csv")
    return str(tmp_path)


def test_load_detail_and_summary_run_in_sequence(
    spark, warehouse, worked_example, example_files
):
    expected = summarise(worked_example).toArrow()
    reopen_warehouse = partial(seen_from_a_new_catalog, warehouse)
    for get_warehouse in (lambda: warehouse, lambda: warehouse, reopen_warehouse):
        queries.load_source_tables(spark, example_files, "csv", get_warehouse())
        assert queries.ivr_detail(spark, example_files, get_warehouse()).count() == 13
        assert_same_rows(
            queries.ivr_summary(spark, example_files, get_warehouse()), expected
        )


def test_views_file_loads_and_line_loads_share_a_database(
    spark, warehouse, awkward_dir
):
    queries.ivr_detail(spark, awkward_dir, warehouse)
    for _ in range(2):
        queries.load_source_tables(spark, awkward_dir, "parquet", warehouse)
        table_sizes_df = queries.warehouse_full_run(spark, awkward_dir, warehouse)
        assert_matches_sql(table_sizes_df, sql.WAREHOUSE_FULL_RUN, awkward_dir)


def test_malformed_file_leaves_tables_unchanged(
    spark, warehouse, awkward_dir, example_files
):
    queries.load_source_tables(spark, awkward_dir, "parquet", warehouse)
    # Inject a synthetic malformed record.
    header = ",".join([*STEP_SCHEMA.names, "exported_at"])
    Path(example_files, "ivr_steps.csv", "more.csv").write_text(
        f"{header}\nnot a step\n"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        queries.load_source_tables(spark, example_files, "csv", warehouse)
    stored_tables = loading.find_stored_sources(seen_from_a_new_catalog(warehouse))
    for stored_df, expected_df in zip(
        stored_tables, read_call_tables(spark, awkward_dir)
    ):
        assert_same_rows(stored_df.drop("line_id"), expected_df)


def test_replay_stages_can_run_in_separate_sessions(spark, warehouse, awkward_dir):
    run_replay = partial(queries.warehouse_script_replay, spark, awkward_dir)
    with pytest.raises(replay.StageOrderError):
        run_replay(warehouse, stages=["detail"])
    for stage in queries.REPLAY_STAGES:
        warehouse = seen_from_a_new_catalog(warehouse)
        run_replay(warehouse, stages=[stage])
        if stage == "detail":
            assert warehouse.read("ivr_detail").columns[-1] == "billig_account_id"
    assert (
        spark.sql(f"SELECT {warehouse.database}.clean_integ(NULL)").first()[0]
        == -999999
    )

    assert_matches_sql(run_replay(warehouse), sql.WAREHOUSE_SCRIPT_REPLAY, awkward_dir)
    assert_matches_sql(warehouse.read("ivr_detail"), sql.IVR_DETAIL, awkward_dir)
    count_exprs = (
        "count(*) AS total_registros, count(DISTINCT ivr_id) AS llamadas_unicas"
    )
    report_df = warehouse.read(replay.CHECK_TABLE)
    assert_matches_sql(report_df, f"SELECT {count_exprs} FROM ivr_calls", awkward_dir)


def test_star_schema_preserves_keys_across_loads_and_detects_dangling_keys(
    spark, warehouse
):
    calls = read_calls(spark, data_dir("sf0.001"))
    initial_rows = (
        star.build_star_schema(warehouse, calls.filter(F.col("exported_at") < at()))
        .read()
        .collect()
    )
    assert initial_rows and set(initial_rows) < set(
        star.build_star_schema(warehouse, calls).read().collect()
    )

    warehouse.table("dim_service", warehouse.read("dim_service").schema).truncate()
    with pytest.raises(star.DanglingKeyError, match="dim_service has 0 rows"):
        star.validate_foreign_keys(warehouse)


def test_every_line_is_skipped_loaded_or_quarantined_once(
    spark, warehouse, awkward_dir
):
    for _ in range(2):
        loaded = queries.load_call_files(spark, awkward_dir, warehouse)
    lines = read_table(spark, awkward_dir, "ivr_file_lines")
    assert_same_rows(
        loaded.select("line_id").union(
            warehouse.read(loading.QUARANTINE_TABLE).select("line_id")
        ),
        lines.filter("source_table = 'ivr_calls' AND line_no <> 1").select("line_id"),
    )


def test_full_run_resumes_and_restarts_when_input_changes(
    spark, warehouse, awkward_dir, stops
):
    def run_job():
        return queries.warehouse_full_run(spark, awkward_dir, warehouse)

    for num_writes in (2, 6, 3):
        assert stops.run(warehouse, num_writes, run_job)
    warehouse = seen_from_a_new_catalog(warehouse)
    assert_matches_sql(run_job(), sql.WAREHOUSE_FULL_RUN, awkward_dir)
    assert not stops.run(warehouse, 1, run_job)

    other_dir = data_dir("sf0.001")
    table_sizes_df = queries.warehouse_full_run(spark, other_dir, warehouse)
    assert_matches_sql(table_sizes_df, sql.WAREHOUSE_FULL_RUN, other_dir)


def test_merge_fixes_is_order_independent_and_idempotent(spark, warehouse, awkward_dir):
    calls = read_calls(spark, awkward_dir)
    fixes = read_table(spark, awkward_dir, "ivr_call_fixes")
    target_table = corrections.get_corrected_calls_table(warehouse)
    corrections.merge_fixes(target_table, calls.limit(0), fixes.filter("fix_id >= 45"))
    corrections.merge_fixes(target_table, calls, fixes.filter("fix_id < 45"))
    corrections.merge_fixes(target_table, calls.limit(0), fixes.filter("fix_id < 60"))
    assert_matches_sql(
        drop_deleted_calls(target_table.read()), sql.MERGE_CALL_FIXES, awkward_dir
    )
