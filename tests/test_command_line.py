"""Tests for running queries from the command line."""

import pytest

from dialmart import cli
from dialmart.calls.repeats import REPEAT_FLAGS
from dialmart.sources.warehouse import Warehouse
from tests.support import assert_same_rows, at, data_dir, collect_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.discover_queries()) <= set(capsys.readouterr().out.split())


def test_job_writes_tables_to_specified_database(spark, tmp_path):
    warehouse_options = [
        "--database",
        "from_command_line",
        "--location",
        str(tmp_path / "it's here"),
    ]
    cli.main(["load_call_files", "--data", data_dir("sf0.001"), *warehouse_options])
    assert not Warehouse.open(spark, "from_command_line").read("ivr_calls").isEmpty()
    assert (tmp_path / "it's here" / "quarantine").is_dir()


def test_passes_options_to_query_and_writes_result(spark, tmp_path):
    output = str(tmp_path / "forecast")
    options = [
        "--data",
        data_dir("sf0.001"),
        "--start",
        "2024-03-04",
        "--output",
        output,
    ]
    cli.main(["call_volume_forecast", *options])
    assert collect_rows(spark.read.parquet(output).selectExpr("min(hour_start)")) == [
        (at(),)
    ]


def test_passes_flags_and_list_options_to_summary(spark, tmp_path):
    output = str(tmp_path / "summary")
    options = [
        "--forward-only",
        "--horizon-hours",
        "0.5",
        "--ignore-phones",
        "UNKNOWN",
        "0",
    ]
    cli.main(
        ["ivr_summary", "--data", data_dir("sf0.001"), "--output", output, *options]
    )
    calls = collect_rows(
        spark.read.parquet(output).select("ivr_id", "phone_number", "start_date")
    )

    def has_repeat_call(ivr_id, phone, start):
        gaps = (
            t - start for i, p, t in calls if i != ivr_id and p == phone and t and start
        )
        return phone not in (None, "UNKNOWN") and any(
            0 <= gap.total_seconds() <= 1800 for gap in gaps
        )

    flags_df = spark.read.parquet(output).select("ivr_id", *REPEAT_FLAGS)
    assert_same_rows(
        flags_df, [(call[0], *[int(has_repeat_call(*call))] * 2) for call in calls]
    )
