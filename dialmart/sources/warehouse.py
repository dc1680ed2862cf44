"""Typed Parquet tables in a Spark database."""

import re
import secrets
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from dialmart.scratch import new_scratch_path

# Marks a fully written copy that is ready to replace the original table.
_REPLACEMENT_SUFFIX = "__successor"


@dataclass(frozen=True)
class Warehouse:
    """A Spark database and the directory containing its tables and streaming checkpoints."""

    spark: SparkSession
    database: str
    location: str

    @classmethod
    def open(
        cls, spark: SparkSession, database: str, location: str | None = None
    ) -> "Warehouse":
        """Open a database, creating it at `location` if it does not exist."""
        location_clause = f" LOCATION {_quote_string(location)}" if location else ""
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}{location_clause}"
        )
        warehouse = cls(
            spark, database, spark.catalog.getDatabase(database).locationUri
        )
        warehouse._finish_swaps()
        return warehouse

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty database in the shared scratch directory."""
        return cls.open(spark, f"dialmart_{uuid.uuid4().hex}", new_scratch_path(spark))

    def qualified(self, name: str) -> str:
        """Return the quoted, database-qualified table name."""
        return f"{_quote_identifier(self.database)}.{_quote_identifier(name)}"

    def read(self, name: str) -> DataFrame:
        """Read a table by name."""
        return self.spark.table(self.qualified(name))

    def find(self, name: str) -> DataFrame | None:
        """Read a table, re-registering it from its files if needed. Return None if not found."""
        if self.kind(name):
            return self.read(name)
        if name not in self._folders():
            return None
        path = f"{self.location}/{name}"
        files = self.spark.read.schema("any int").parquet(path).inputFiles()
        if not files:
            return None
        df = self.spark.read.parquet(path)
        data_columns = (
            self.spark.read.option("recursiveFileLookup", True).parquet(path).columns
        )
        partition_schema = df.schema[len(data_columns) :]
        int_columns = (
            field.name for field in partition_schema if field.dataType == IntegerType()
        )
        schema = df.withColumns(
            {key: F.col(key).cast("bigint") for key in int_columns}
        ).schema
        return self.table(name, schema, partition_schema.names).read()

    def table(
        self, name: str, schema: StructType, partition_by: Sequence[str] = ()
    ) -> "Table":
        """Return the named table, creating an empty one if it does not exist.

        Without a metastore, catalog entries are lost when the session ends. The table directories
        remain and are re-registered here.
        """
        try:
            self._create(name, schema, partition_by)
        except PySparkException as error:
            if error.getCondition() != "LOCATION_ALREADY_EXISTS":
                raise
            self._create(name, schema, partition_by, f"{self.location}/{name}")
            if partition_by:
                self.spark.catalog.recoverPartitions(self.qualified(name))
        if (existing_columns := self.read(name).columns) != schema.names:
            raise ValueError(
                f"{name} already exists with other columns: {existing_columns}"
            )
        return Table(self, name, schema)

    def attach(self, name: str, schema: StructType, path: str) -> None:
        """Register external Parquet files as a view, so that loads cannot truncate them."""
        columns = ", ".join(
            f"{_quote_identifier(f.name)}::{f.dataType.simpleString()}" for f in schema
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(name)} ({_join_identifiers(schema.names)}) "
            f"AS SELECT {columns} FROM parquet.{_quote_identifier(path)}"
        )

    def detach(self, name: str) -> None:
        """Drop a view created by `attach`, keeping its files. No-op if `name` is a table."""
        if self.kind(name) == "VIEW":
            self.spark.sql(f"DROP VIEW {self.qualified(name)}")

    def unite(self, name: str, schema: StructType, tables: Sequence[str]) -> None:
        """Create or replace a UNION ALL view over `tables` with the columns of `schema`."""
        selects = (
            f"SELECT {_join_identifiers(schema.names)} FROM {self.qualified(table)}"
            for table in tables
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {' UNION ALL '.join(selects)}"
        )

    def rename_column(self, name: str, old_column: str, new_column: str) -> str:
        """Rename a column, preserving its position and data, and return the backup table's name.

        Parquet resolves columns by name, so the table is copied without a shuffle and the copy is
        swapped in. The original table is kept as the backup. An interrupted swap is completed the
        next time the database is opened.
        """
        df = self.find(name)
        if df is None:
            raise ValueError(f"there is no table {name}")
        if not self.is_managed(name) and (
            self.kind(name) == "VIEW" or name not in self._folders()
        ):
            raise ValueError(
                f"the database does not own the files of {name}, and cannot swap them"
            )
        if old_column not in df.columns:
            raise ValueError(f"{name} has no column {old_column}")
        if new_column.lower() in (column.lower() for column in df.columns):
            raise ValueError(f"{name} already has a column {new_column}")

        columns = self.spark.catalog.listColumns(self.qualified(name))
        partition_by = [
            new_column if c.name == old_column else c.name
            for c in columns
            if c.isPartition
        ]
        staging_table = f"{name}_after_{uuid.uuid4().hex[:8]}"
        renamed_df = df.withColumnRenamed(old_column, new_column)
        self._create(staging_table, renamed_df.schema, partition_by)
        renamed_df.write.insertInto(self.qualified(staging_table))
        self._move(staging_table, name + _REPLACEMENT_SUFFIX)
        return self._swap(name)

    def kind(self, name: str) -> str | None:
        """Return the table type (MANAGED, EXTERNAL or VIEW), or None if not in the catalog."""
        catalog = self.spark.catalog
        qualified_name = self.qualified(name)
        return (
            catalog.getTable(qualified_name).tableType
            if catalog.tableExists(qualified_name)
            else None
        )

    def is_managed(self, name: str) -> bool:
        """Return whether the table is managed, meaning the catalog owns its files."""
        return self.kind(name) == "MANAGED"

    def _finish_swaps(self) -> None:
        for dir_name in self._folders():
            if dir_name.endswith(_REPLACEMENT_SUFFIX):
                self._swap(dir_name.removesuffix(_REPLACEMENT_SUFFIX))

    def _swap(self, name: str) -> str:
        backup_table = f"{name}_before_{uuid.uuid4().hex[:8]}"
        if name in self._folders():
            self._move(name, backup_table)
        self._move(name + _REPLACEMENT_SUFFIX, name)
        return backup_table

    def _move(self, source: str, target: str) -> None:
        """Rename a table and its directory, which later sessions use to discover the table."""
        if self.is_managed(source):
            self.spark.sql(
                f"ALTER TABLE {self.qualified(source)} RENAME TO {self.qualified(target)}"
            )
            return
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(source)}")
        fs, root = self._file_system()
        if not fs.rename(root.suffix(f"/{source}"), root.suffix(f"/{target}")):
            raise OSError(f"the folder of {source} could not be renamed to {target}")
        self.find(target)

    def _folders(self) -> list[str]:
        fs, root = self._file_system()
        return (
            [e.getPath().getName() for e in fs.listStatus(root)]
            if fs.exists(root)
            else []
        )

    def _file_system(self) -> tuple:
        root = self.spark._jvm.org.apache.hadoop.fs.Path(self.location)
        return root.getFileSystem(self.spark._jsc.hadoopConfiguration()), root

    def _create(
        self,
        name: str,
        schema: StructType,
        partition_by: Sequence[str],
        path: str | None = None,
    ) -> None:
        columns = ", ".join(
            f"{_quote_identifier(f.name)} {f.dataType.simpleString()}" for f in schema
        )
        clauses = [
            f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({columns}) USING parquet"
        ]
        if partition_by:
            clauses.append("OPTIONS (partitionOverwriteMode 'dynamic')")
            clauses.append(f"PARTITIONED BY ({_join_identifiers(partition_by)})")
        if path:
            clauses.append(f"LOCATION {_quote_string(path)}")
        self.spark.sql(" ".join(clauses))


@dataclass(frozen=True)
class Table:
    """A warehouse table with a fixed schema."""

    warehouse: Warehouse
    name: str
    schema: StructType

    @property
    def qualified(self) -> str:
        """The quoted, database-qualified table name."""
        return self.warehouse.qualified(self.name)

    def read(self) -> DataFrame:
        """Read the table as a DataFrame."""
        return self.warehouse.read(self.name)

    def insert(self, df: DataFrame, columns: Sequence[str] | None = None) -> None:
        """Append rows with `INSERT INTO table [(columns)]` semantics.

        The columns of `df` are matched by position to `columns`, or to the table's columns if no
        list is given. Unlisted columns are set to null.
        """
        if columns is not None:
            unknown_columns = [
                name for name in columns if name not in self.schema.names
            ]
            if unknown_columns:
                raise ValueError(f"{self.name} has no columns {unknown_columns}")
            df = df.toDF(*columns).select(
                *(f.name if f.name in columns else F.lit(None) for f in self.schema)
            )
        self._write(df, overwrite=False)

    def insert_values(self, *values) -> None:
        """Append one row as a single file."""
        self.insert(self.warehouse.spark.range(0, 1, 1, 1).select(*map(F.lit, values)))

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table or, if it is partitioned, only the partitions present in `df`.

        Columns are matched by name.
        """
        self._write(df.select(*self.schema.names), overwrite=True)

    def truncate(self) -> None:
        """Delete all rows from an unpartitioned table, preserving its schema."""
        if self.warehouse.is_managed(self.name):
            self.warehouse.spark.sql(f"TRUNCATE TABLE {self.qualified}")
        else:
            nulls = (F.lit(None).alias(name) for name in self.schema.names)
            self.overwrite(self.warehouse.spark.range(0).select(*nulls))

    def _write(self, df: DataFrame, overwrite: bool) -> None:
        # Hadoop commits all task output under the application attempt ID, which defaults to 0.
        # Use a random ID so an append does not also commit files left behind by a killed job.
        attempt_option = (
            f"'mapreduce.job.application.attempt.id' = '{secrets.randbelow(2**31)}'"
        )
        df.sparkSession.sql(
            f"INSERT {'OVERWRITE' if overwrite else 'INTO'} {self.qualified} WITH ({attempt_option}) "
            "SELECT * FROM {rows}",
            rows=df.toDF(*self.schema.names),
        )
        # Refresh this session's cached file listing, as micro-batches run in a separate session.
        self.warehouse.spark.catalog.refreshTable(self.qualified)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _join_identifiers(names: Sequence[str]) -> str:
    return ", ".join(map(_quote_identifier, names))


def _quote_string(text: str) -> str:
    return "'" + re.sub(r"(['\\])", r"\\\1", text) + "'"
