"""Test file I/O, warehouse tables and upserts."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException

from dialmart.sources.files import FILE_FORMATS, read_files, write_files
from dialmart.sources.lines import read_lines
from dialmart.sources.partitioned import (
    PartitionedTable,
    partition_by_id_range,
    build_range_filter,
)
from dialmart.sources.schemas import (
    BIGINT,
    DOUBLE,
    STRING,
    TIMESTAMP,
    create_literal_df,
    build_schema,
)
from dialmart.sources.warehouse import Warehouse
from tests.support import Stopped, assert_same_rows, at, seen_from_a_new_catalog

NOTE_SCHEMA = build_schema(id=BIGINT, text=STRING)


@pytest.fixture
def notes(spark):
    return lambda *rows: create_literal_df(spark, NOTE_SCHEMA, rows)


def make_partitioned_table(warehouse):
    return PartitionedTable(
        warehouse, "notes", NOTE_SCHEMA, partition_by_id_range("id", 10)
    )


def get_warehouse_dir(warehouse):
    return Path(urlparse(warehouse.location).path)


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_file_round_trip_preserves_values(spark, tmp_path, file_format):
    texts = [None, "", " a ", "a\r\nb", "\r", "\n\n", '"', '""', '\\"', "a,b"]
    texts += ["#x", "\0", "null", "😀"]
    rows = [
        (text, 1709510400.1 + n / 3, at(microseconds=n), text)
        for n, text in enumerate(texts)
    ]
    extreme_row = ("\N{BYTE ORDER MARK}x" * 40000, float("inf"), at(days=-400000), "")
    rows += [(None, None, None, None), extreme_row] * 2
    schema = build_schema(first=STRING, number=DOUBLE, instant=TIMESTAMP, last=STRING)
    write_files(
        create_literal_df(spark, schema, rows), str(tmp_path / "out"), file_format
    )
    assert_same_rows(
        read_files(spark, str(tmp_path / "out"), schema, file_format), rows
    )


@pytest.mark.parametrize(
    "content", ["id,text\nx,a\n", "id,text\n1,a,b\n", "text,id\n1,2\n"]
)
def test_read_fails_on_malformed_csv(spark, tmp_path, content):
    # The malformed content is synthetic.
    (tmp_path / "notes.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_files(spark, str(tmp_path), NOTE_SCHEMA, "csv").collect()


@pytest.mark.parametrize("multi_line", [True, False])
def test_read_accepts_lf_and_crlf_line_endings(spark, tmp_path, multi_line):
    (tmp_path / "unix.csv").write_bytes(b"id,text\n1,a\n2,\n")
    (tmp_path / "windows.csv").write_bytes(b'id,text\r\n3,"c,d"\r\n4,e\r\n5,""\r\n')
    df = read_files(spark, str(tmp_path), NOTE_SCHEMA, "csv", multi_line)
    assert_same_rows(df, [(1, "a"), (2, None), (3, "c,d"), (4, "e"), (5, "")])


def test_csv_is_splittable_when_multi_line_is_disabled(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    (tmp_path / "notes.csv").write_text(
        "id,text\n" + "".join(f"{n},x\n" for n in range(2000))
    )
    df = read_files(session, str(tmp_path), NOTE_SCHEMA, "csv", multi_line=False)
    assert df.selectExpr("spark_partition_id()").distinct().count() > 4
    assert_same_rows(df, [(n, "x") for n in range(2000)])


def test_read_rejects_parquet_with_missing_column(spark, notes, tmp_path):
    write_files(notes((1, "a")).drop("text"), str(tmp_path / "out"), "parquet")
    with pytest.raises(ValueError, match="text"):
        read_files(spark, str(tmp_path / "out"), NOTE_SCHEMA, "parquet")


def test_insert_resolves_columns_by_position_or_column_list(warehouse, notes):
    table = warehouse.table("notes", NOTE_SCHEMA)
    table.insert(notes((1, "a")).toDF("text", "id"))
    table.insert(
        notes((2, "b")).select("text", "id").toDF("x", "y"), columns=["text", "id"]
    )
    table.insert(notes((3, "c")).select("id"), columns=["id"])
    with pytest.raises(ValueError, match="nothing"):
        table.insert(notes((4, "d")), columns=["id", "nothing"])
    assert_same_rows(table.read(), [(1, "a"), (2, "b"), (3, None)])
    table.truncate()
    assert table.read().isEmpty() and table.read().schema == NOTE_SCHEMA


def test_schema_mismatch_with_existing_table_raises(warehouse):
    warehouse.table("notes", NOTE_SCHEMA)
    with pytest.raises(ValueError, match="other columns"):
        warehouse.table("notes", build_schema(text=STRING, id=BIGINT))


def test_append_ignores_uncommitted_files_from_killed_job(warehouse, notes):
    table = warehouse.table("notes", NOTE_SCHEMA)
    assert table.read().isEmpty()
    stale_task_dir = (
        get_warehouse_dir(warehouse)
        / "notes"
        / "_temporary"
        / "0"
        / "task_1_0001_m_000000"
    )
    notes((1, "from the killed job")).write.parquet(str(stale_task_dir))
    table.insert(notes((1, "a")))
    assert_same_rows(table.read(), [(1, "a")])


def test_tables_are_rediscovered_without_metastore(warehouse, notes):
    warehouse.table("plain", NOTE_SCHEMA).insert(notes((1, "a")))
    make_partitioned_table(warehouse).overwrite(notes((1, "a"), (11, "b")))

    reopened = seen_from_a_new_catalog(warehouse)
    make_partitioned_table(reopened).upsert(notes((2, "c")), ["id"])
    assert_same_rows(
        make_partitioned_table(reopened).read(), [(1, "a"), (2, "c"), (11, "b")]
    )
    unpartitioned_table = reopened.table("plain", NOTE_SCHEMA)
    assert unpartitioned_table.read().count() == 1
    unpartitioned_table.truncate()
    assert unpartitioned_table.read().isEmpty()


def test_rename_column_preserves_rows_and_column_order(warehouse, notes):
    rows = [(1, "a"), (1, "a"), (None, None)]
    warehouse.table("notes", NOTE_SCHEMA).insert(notes(*rows))
    for old, new in [("absent", "x"), ("id", "text"), ("id", "TEXT")]:
        with pytest.raises(ValueError):
            warehouse.rename_column("notes", old, new)
    assert [path.name for path in get_warehouse_dir(warehouse).iterdir()] == ["notes"]

    backup = warehouse.rename_column("notes", "id", "number")
    assert warehouse.read("notes").columns == ["number", "text"]
    assert_same_rows(warehouse.read("notes"), rows)
    assert_same_rows(warehouse.read(backup), rows)


@pytest.mark.parametrize("moves", [1, 2, 3])
def test_rename_column_in_new_session_recovers_from_interruption(
    warehouse, notes, monkeypatch, moves
):
    make_partitioned_table(warehouse).overwrite(notes((1, "a"), (11, "b")))
    original_move = Warehouse._move
    completed_moves = []

    def move_with_failure(*args):
        completed_moves.append(original_move(*args))
        if len(completed_moves) == moves:
            raise Stopped

    monkeypatch.setattr(Warehouse, "_move", move_with_failure)
    with pytest.raises(Stopped):
        seen_from_a_new_catalog(warehouse).rename_column("notes", "text", "body")

    renamed_df = seen_from_a_new_catalog(warehouse).find("notes")
    assert renamed_df.schema == build_schema(id=BIGINT, body=STRING, id_range=BIGINT)
    assert_same_rows(renamed_df, [(1, "a", 0), (11, "b", 1)])


def test_attached_files_are_read_only(spark, warehouse, notes, tmp_path):
    path = str(tmp_path / "out")
    write_files(notes((1, "a")), path, "parquet")
    warehouse.attach("notes", NOTE_SCHEMA, path)
    with pytest.raises(ValueError, match="does not own"):
        warehouse.rename_column("notes", "text", "body")
    with pytest.raises(AnalysisException):
        warehouse.table("notes", NOTE_SCHEMA).truncate()
    assert warehouse.read("notes").first().asDict() == {"id": 1, "text": "a"}


def test_raw_lines_are_numbered_across_splits_and_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "200")
    expected = []
    for table, name, num_lines in [
        ("calls", "a", 150),
        ("calls", "b", 1),
        ("steps", "a", 40),
    ]:
        file = tmp_path / table / name
        file.parent.mkdir(exist_ok=True)
        texts = ["x" * (n % 9) for n in range(num_lines)]
        file.write_text("\r\n".join(texts) + "\n")
        expected += [
            (table, f"file:{file}", *line) for line in enumerate(texts, start=1)
        ]
    lines_df = read_lines(
        session, {table: str(tmp_path / table) for table in ("calls", "steps")}
    )
    assert_same_rows(
        lines_df, [(line_id, *line) for line_id, line in enumerate(expected, start=1)]
    )


def test_range_filter_excludes_largest_gaps(spark, notes):
    def get_matching_ids(*ids):
        df = notes(*((note_id, "") for note_id in ids))
        range_filter = build_range_filter(
            df, "id", partition_by_id_range("id", 10), ranges=2
        )
        return [row.id for row in spark.range(20000).filter(range_filter).collect()]

    assert get_matching_ids(5, 12, 900, None) == [*range(5, 13), 900]
    assert set(get_matching_ids(5, 10245, 30, 700)) >= {5, 10245, 30, 700}
    assert get_matching_ids() == []


def test_upsert_rewrites_only_affected_partitions(warehouse, notes):
    table = make_partitioned_table(warehouse)
    table.upsert(notes((1, "a"), (2, "b"), (11, "c"), (21, "d")), ["id"])
    unaffected_partition = get_warehouse_dir(warehouse) / "notes" / "id_range=1"
    files = set(unaffected_partition.iterdir())
    table.upsert(notes((2, "new"), (31, "e")), ["id"], retired=notes((21, "d")))
    assert_same_rows(table.read(), [(1, "a"), (2, "new"), (11, "c"), (31, "e")])
    assert files and files == set(unaffected_partition.iterdir())
    assert not list(get_warehouse_dir(warehouse).glob("staged-*"))


def test_next_job_recovers_partition_lost_in_interrupted_upsert(
    warehouse, notes, stops
):
    table = make_partitioned_table(warehouse)
    table.overwrite(notes((1, "a"), (2, "b")))
    assert stops.run(warehouse, 1, lambda: table.upsert(notes((2, "new")), ["id"]))
    warehouse.spark.sql(
        f"ALTER TABLE {warehouse.qualified('notes')} DROP PARTITION (id_range = 0)"
    )
    assert_same_rows(
        make_partitioned_table(seen_from_a_new_catalog(warehouse)).read(),
        [(1, "a"), (2, "new")],
    )
