"""Intermediate results that outlive an executor, kept under `spark.checkpoint.dir`."""

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors. It must be set except in local mode."""
    context = spark.sparkContext
    scratch_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not scratch_dir:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        scratch_dir = tempfile.mkdtemp(prefix="dialmart-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique, unused path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/dialmart-{uuid.uuid4().hex}"


@contextmanager
def passing_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary path from `new_scratch_path` and delete it when the `with` block exits."""
    temp_dir = new_scratch_path(spark)
    try:
        yield temp_dir
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(temp_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` so that downstream consumers do not recompute it."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def materialise(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet and read it back, giving the planner accurate size statistics.

    Use this instead of `checkpoint` in iterative jobs: a checkpoint inherits its size estimate,
    which is squared by each self-join.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Workspace:
    """Tracks intermediate tables so an iterative job can delete them once it is done with them.

    Only directories created by this workspace are deleted. Exiting the `with` block releases all
    remaining tables, so any result needed afterwards must be saved elsewhere first.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._written: dict[int, tuple[DataFrame, str]] = {}

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        self.release(*(saved_df for saved_df, _ in self._written.values()))

    def save(self, df: DataFrame) -> DataFrame:
        """Materialise `df` as Parquet, keeping the files until the result is released."""
        path = new_scratch_path(self.spark)
        df.write.parquet(path)
        return self._note(self.spark.read.schema(df.schema).parquet(path), path)

    def save_parts(
        self, df: DataFrame, column: str, values: Sequence[int]
    ) -> list[DataFrame]:
        """Write `df` once, partitioned by `column`, and return one DataFrame per given value."""
        path = new_scratch_path(self.spark)
        df.write.partitionBy(column).parquet(path)
        saved_df = self.spark.read.schema(df.schema).parquet(path).select(*df.columns)
        return [
            self._note(
                saved_df.filter(saved_df[column] == value), f"{path}/{column}={value}"
            )
            for value in map(int, values)
        ]

    def release(self, *dfs: DataFrame) -> None:
        """Delete the files backing `dfs`, ignoring DataFrames not saved by this workspace."""
        for df in dfs:
            _, path = self._written.pop(id(df), (None, None))
            if path:
                hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
                hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(
                    hadoop_path, True
                )

    def _note(self, saved_df: DataFrame, path: str) -> DataFrame:
        self._written[id(saved_df)] = saved_df, path
        return saved_df
