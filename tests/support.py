"""Test helpers for comparing Spark with DuckDB, building small tables, and injecting failures."""

import math
import os
import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from dialmart.academy.tables import ACADEMY, MIXED_BATCH_SCHEMA
from dialmart.sources.schemas import DELIVERED_SCHEMAS
from dialmart.sources.warehouse import Warehouse

SCHEMAS = {
    **DELIVERED_SCHEMAS,
    **{spec.name: spec.staged_schema for spec in ACADEMY},
    "academy_next": MIXED_BATCH_SCHEMA,
}


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from Monday 2024-03-04 00:00 UTC."""
    return datetime(2024, 3, 4, tzinfo=timezone.utc) + timedelta(**offset)


def create_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling missing columns with null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name]))


def create_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_data_dir(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write one Parquet file per table and return the folder path. Omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, with UTC timestamps and NaN as a string so it compares equal."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = []
    for column in table.columns:
        if pa.types.is_timestamp(column.type):
            column = column.cast(pa.timestamp("us", "UTC"))
        values = column.to_pylist()
        if pa.types.is_floating(column.type):
            values = ["NaN" if value != value else value for value in values]
        columns.append(values)
    return list(zip(*columns))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list
) -> None:
    """Assert that rows match in any order, counting duplicates and allowing a float tolerance."""
    actual_rows = Counter(collect_rows(actual))
    expected_rows = Counter(
        expected if isinstance(expected, list) else collect_rows(expected)
    )
    extra, missing = (
        sorted(c.elements(), key=_approx_sort_key)
        for c in (actual_rows - expected_rows, expected_rows - actual_rows)
    )
    assert len(extra) == len(missing) and all(
        map(_rows_approx_equal, extra, missing)
    ), (
        f"{len(extra)} rows too many, such as {extra[:3]}; "
        f"{len(missing)} missing, such as {missing[:3]}"
    )


def get_type_families(table: pa.Table) -> list[str]:
    """Return column types without their widths, which may differ between Spark and DuckDB."""
    type_names = (
        re.sub(r"decimal128\(38, 0\)", "int", str(field.type)) for field in table.schema
    )
    return [re.sub(r"^large_|(?<=int)\d+|\[.*", "", name) for name in type_names]


def assert_matches_sql(actual: DataFrame, sql: str, folder: str) -> None:
    expected = run_sql(sql, folder)
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)


def brute_force_clusters(memberships: list[tuple]) -> list[tuple]:
    """Merge (group, node) pairs into connected components and return (node, min node, size)."""
    cluster_by_node, first_node_by_group = {}, {}
    for group, node in memberships:
        node_cluster = cluster_by_node.setdefault(node, {node})
        group_cluster = cluster_by_node[first_node_by_group.setdefault(group, node)]
        if node_cluster is not group_cluster:
            group_cluster |= node_cluster
            cluster_by_node.update(dict.fromkeys(node_cluster, group_cluster))
    return [
        (node, min(cluster), len(cluster)) for node, cluster in cluster_by_node.items()
    ]


def seen_from_a_new_catalog(warehouse: Warehouse) -> Warehouse:
    """Reopen the location with no registered tables, like a new process without a metastore."""
    return Warehouse.open(
        warehouse.spark, f"again_{uuid.uuid4().hex}", warehouse.location
    )


class Stopped(Exception):
    """Raised to simulate a killed job."""


class WriteFailureInjector:
    """Fails jobs in selected warehouses immediately after a given number of table writes."""

    def __init__(self):
        self._writes_left = {}

    def watching(self, write_fn: Callable) -> Callable:
        def wrapper(table, *args, **kwargs):
            write_fn(table, *args, **kwargs)
            if table.warehouse in self._writes_left:
                self._writes_left[table.warehouse] -= 1
                if self._writes_left[table.warehouse] <= 0:
                    raise Stopped

        return wrapper

    def run(self, warehouse: Warehouse, max_writes: int, job: Callable) -> bool:
        """Run the job for at most `max_writes` writes and return whether it was interrupted."""
        self._writes_left[warehouse] = max_writes
        try:
            job()
            return False
        except (Stopped, StreamingQueryException) as error:
            assert isinstance(error, Stopped) or "Stopped" in str(error), error
            return True
        finally:
            del self._writes_left[warehouse]


def precompute_fixture(
    request: pytest.FixtureRequest,
    fixture_name: str,
    compute_fn: Callable,
    *param_names: str,
) -> Iterator:
    """Submit `compute_fn` for each selected test using the fixture; yield futures keyed by params.

    A Spark job uses only one core on data this small, so several jobs run concurrently.
    """
    tests = [
        item for item in request.session.items if fixture_name in item.fixturenames
    ]
    param_sets = [
        tuple(test.callspec.params[name] for name in param_names) for test in tests
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {params: pool.submit(compute_fn, *params) for params in param_sets}
    pool.shutdown(cancel_futures=True)


def _approx_sort_key(row: tuple) -> list[str]:
    return [
        f"{value:.13g}" if isinstance(value, float) else repr(value) for value in row
    ]


def _rows_approx_equal(row: tuple, other: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-13, abs_tol=1e-12)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(row, other, strict=True)
    )
