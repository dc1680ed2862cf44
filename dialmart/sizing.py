"""Temporary session config overrides that keep tasks small regardless of input size.

Overrides apply to actions run inside the `with` block and do not affect results.
"""

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from functools import reduce
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SCAN_PARTITION_BYTES = 8 << 20
_SHUFFLE_PARTITION_BYTES = 16 << 20
_ROWS_PER_PARTITION = 1_000_000
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
_AQE_BROADCAST_THRESHOLD_KEY = "spark.sql.adaptive.autoBroadcastJoinThreshold"

# Maps (session, config key) to the original value, followed by the overrides of running jobs.
_held: dict[tuple[SparkSession, str], list] = {}
_lock = Lock()


@contextmanager
def holding(
    spark: SparkSession, settings: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Override session settings, restoring each original value when its last override exits."""
    with _lock:
        for key, value in settings.items():
            _held.setdefault((spark, key), [spark.conf.get(key, None)]).append(value)
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _lock:
            for key, value in settings.items():
                values = _held[spark, key]
                del values[len(values) - 1 - values[::-1].index(value)]
                if values[-1] is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, values[-1])
                if len(values) == 1:
                    del _held[spark, key]


def limit_task_size(*inputs: DataFrame) -> AbstractContextManager:
    """Cap the bytes read per task and scale shuffle partitions with the input row count.

    Spark sizes tasks by compressed bytes, but these tables are about 30 times larger in memory.
    Session settings that already produce smaller tasks are preserved.
    """
    spark = inputs[0].sparkSession
    row_count = reduce(
        lambda a, b: a.union(b), (df.select(F.lit(0)) for df in inputs)
    ).count()
    limits = {
        "spark.sql.files.maxPartitionBytes": _SCAN_PARTITION_BYTES,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": _SHUFFLE_PARTITION_BYTES,
    }
    settings = {
        key: min(_parse_bytes(spark.conf.get(key)), limit)
        for key, limit in limits.items()
    }
    settings[_SHUFFLE_PARTITIONS_KEY] = max(
        int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)), row_count // _ROWS_PER_PARTITION
    )
    return holding(spark, settings)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Delete a job's shuffle files when it ends instead of waiting for garbage collection."""
    return holding(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}
    )


def adaptive_broadcasts_only(spark: SparkSession) -> AbstractContextManager:
    """Broadcast only based on AQE shuffle statistics, as compressed files understate data size."""
    threshold = spark.conf.get(_AQE_BROADCAST_THRESHOLD_KEY, None) or spark.conf.get(
        _BROADCAST_THRESHOLD_KEY
    )
    return holding(
        spark, {_BROADCAST_THRESHOLD_KEY: -1, _AQE_BROADCAST_THRESHOLD_KEY: threshold}
    )


@contextmanager
def unsorted_writes(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield `rows` in a session that uses concurrent output writers to skip the pre-write sort.

    A separate session is required because changing this setting breaks other in-progress writes.
    """
    spark = rows.sparkSession
    view_name = f"rows_{uuid.uuid4().hex}"
    write_session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            write_session.conf.set(key, value)
    write_session.conf.set("spark.sql.maxConcurrentOutputFileWriters", 32)
    rows.createGlobalTempView(view_name)
    try:
        yield write_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def allow_subset_copartitioning(spark: SparkSession) -> AbstractContextManager:
    """Let joins skip the shuffle when inputs are co-partitioned on a subset of the join keys."""
    return holding(spark, {"spark.sql.requireAllClusterKeysForCoPartition": False})


def _parse_bytes(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) << 10 * " kmgtp".index(unit or " ")
