"""Readers for a data directory with one `<table>.parquet` file or subdirectory per table."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from dialmart.sources.schemas import DELIVERED_SCHEMAS, SOURCE_SCHEMAS


class CallTables(NamedTuple):
    """The IVR source tables: calls, their modules, and the steps within each module."""

    calls: DataFrame
    modules: DataFrame
    steps: DataFrame

    def each(self, transform: Callable[[DataFrame], DataFrame]) -> "CallTables":
        """Apply `transform` to each of the three tables."""
        return CallTables(*map(transform, self))

    def by_name(self) -> dict[str, DataFrame]:
        """Return the three DataFrames keyed by warehouse table name."""
        return dict(zip(SOURCE_SCHEMAS, self))


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in `data_dir`."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an IVR table with its declared schema."""
    return spark.read.schema(DELIVERED_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )


def read_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `ivr_calls` table."""
    return read_table(spark, data_dir, "ivr_calls")


def read_modules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `ivr_modules` table."""
    return read_table(spark, data_dir, "ivr_modules")


def read_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `ivr_steps` table."""
    return read_table(spark, data_dir, "ivr_steps")


def read_call_tables(spark: SparkSession, data_dir: str) -> CallTables:
    """Read all three source tables."""
    return CallTables(*(read_table(spark, data_dir, name) for name in SOURCE_SCHEMAS))
