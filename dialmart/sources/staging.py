"""Staged writes with crash recovery, for changes that must not be left partially applied."""

import json
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from dialmart.session import run_concurrently
from dialmart.sources.schemas import STRING, build_schema
from dialmart.sources.warehouse import Table, Warehouse


@dataclass(frozen=True)
class StagedChange:
    """Writes new rows to a staging directory, records a manifest, and only then publishes them.

    Parquet tables have no transactions. If a job fails while publishing, the manifest remains in
    the `<name>_pending` table, and the next job must call `finish` before reading anything.
    `publish` takes the staged DataFrames and `metadata` as keyword arguments and must be
    idempotent.
    """

    warehouse: Warehouse
    name: str
    publish: Callable[..., None]

    def apply(self, dfs: Mapping[str, DataFrame], **metadata) -> None:
        """Stage and publish `dfs`, then delete the staged files. `metadata` must be JSON values."""
        spark = self.warehouse.spark
        staging_dir = f"{self.warehouse.location}/staged-{uuid.uuid4().hex}"
        paths = {name: f"{staging_dir}/{name}" for name in dfs}
        run_concurrently(spark, [partial(dfs[n].write.parquet, paths[n]) for n in dfs])

        pending_table = self._pending()
        pending_table.insert_values(json.dumps({"folders": paths, "details": metadata}))
        staged_dfs = {
            n: spark.read.schema(dfs[n].schema).parquet(paths[n]) for n in dfs
        }
        self.publish(**staged_dfs, **metadata)
        pending_table.truncate()

        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(staging_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )

    def finish(self) -> None:
        """Publish the pending change left by an interrupted job, if there is one."""
        pending_table = self._pending()
        pending_df = pending_table.read()
        pending_row = pending_df.first() if pending_df.inputFiles() else None
        if pending_row:
            manifest = json.loads(pending_row.note)
            read_parquet = self.warehouse.spark.read.parquet
            staged_dfs = {
                name: read_parquet(path) for name, path in manifest["folders"].items()
            }
            self.publish(**staged_dfs, **manifest["details"])
            pending_table.truncate()

    def _pending(self) -> Table:
        return self.warehouse.table(f"{self.name}_pending", build_schema(note=STRING))
