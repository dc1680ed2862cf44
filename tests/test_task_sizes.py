"""Test that jobs keep tasks, shuffles and files small regardless of input compression ratio."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from dialmart import sizing
from dialmart.academy import linkage
from dialmart.academy import queries as academy
from dialmart.extracts import queries as extracts
from dialmart.models import queries as models
from dialmart.plans import queries as plans
from dialmart.reports import queries as reports
from dialmart.reports.steps import count_retry_runs
from dialmart.sources import datasets, files
from dialmart.sources.warehouse import Table
from tests.support import assert_same_rows, data_dir

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def test_limit_task_size_scales_partitions_with_row_count_and_restores_conf(spark):
    session = spark.newSession()
    session.conf.set(MAX_PARTITION_BYTES_KEY, "1m")
    original_conf = session.conf.getAll
    first, second = (
        sizing.limit_task_size(session.range(n * 1_000_000)) for n in (4, 5)
    )
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert [
            session.conf.get(name)
            for name in (MAX_PARTITION_BYTES_KEY, SHUFFLE_PARTITIONS_KEY)
        ] == [str(1 << 20), "5"]
    assert session.conf.getAll == original_conf


def test_gzip_csv_round_trip_preserves_rows(spark, awkward_dir, tmp_path):
    steps_df = datasets.read_steps(spark, awkward_dir)
    output_dir = tmp_path / "steps"
    files.write_files(steps_df, str(output_dir), "csv", "gzip")
    assert {path.suffix for path in output_dir.glob("part-*")} == {".gz"}
    assert_same_rows(
        files.read_files(spark, str(output_dir), steps_df.schema, "csv"), steps_df
    )


@pytest.fixture
def splits(spark, monkeypatch):
    """Record the maxPartitionBytes setting in effect for each table or file write."""
    split_sizes = []

    def spy_on(write):
        def wrapper(*args, **kwargs):
            split_sizes.append(int(spark.conf.get(MAX_PARTITION_BYTES_KEY).rstrip("b")))
            return write(*args, **kwargs)

        return wrapper

    monkeypatch.setattr(Table, "_write", spy_on(Table._write))
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_on(DataFrameWriter.parquet))
    return split_sizes


def test_duplicate_check_limits_split_size(spark, awkward_dir, splits):
    plans.summary_duplicate_check(spark, awkward_dir)
    assert max(splits) <= 8 << 20


def test_script_replay_limits_split_size(spark, awkward_dir, warehouse, splits):
    plans.warehouse_script_replay(spark, awkward_dir, warehouse, stages=["load"])
    splits.clear()
    plans.warehouse_script_replay(
        spark, awkward_dir, warehouse, stages=plans.REPLAY_STAGES[1:]
    )
    assert max(splits) <= 8 << 20


def test_record_linkage_expands_only_a_subset_of_match_keys(spark, monkeypatch):
    row_counts, original_fn = [], linkage._spelt
    monkeypatch.setattr(
        linkage, "_spelt", lambda df: row_counts.append(df.count()) or original_fn(df)
    )
    linked_df = academy.student_record_linkage(spark, data_dir("sf0.01"))
    assert max(row_counts) < linked_df.count() / 2


def test_modules_and_steps_are_not_broadcast_despite_small_file_size(spark, capsys):
    extracts.modules_with_steps(spark, data_dir("sf0.001")).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_ivr_summary_limits_split_size(spark, awkward_dir, splits):
    plans.ivr_summary(spark, awkward_dir)
    assert max(splits) <= 8 << 20


def test_recall_prediction_limits_split_size(spark, empty_dir, splits):
    models.recall_prediction(spark, empty_dir)
    assert max(splits) <= 8 << 20


def test_step_retry_runs_limits_split_size(spark, awkward_dir, splits):
    reports.step_retry_runs(spark, awkward_dir)
    assert splits and max(splits) <= 8 << 20


def test_retry_runs_plan_has_no_cross_join_single_partition_or_python_udf(
    spark, capsys
):
    count_retry_runs(datasets.read_steps(spark, data_dir("sf0.001"))).explain()
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python", capsys.readouterr().out
    )


def test_initial_load_is_published_without_join(spark, empty_dir, monkeypatch, capsys):
    insert = Table.insert
    monkeypatch.setattr(
        Table, "insert", lambda table, df: df.explain() or insert(table, df)
    )
    academy.academy_validated_load(spark, empty_dir)
    explain_output = capsys.readouterr().out
    assert "FileScan" in explain_output and "Join" not in explain_output
