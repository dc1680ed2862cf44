"""Data quality audits that run on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from dialmart.quality import delivery, structure
from dialmart.sources.datasets import (
    read_call_tables,
    read_calls,
    read_modules,
    read_steps,
)


def hierarchy_orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned modules and steps, which flattening drops, and childless calls and modules."""
    return structure.find_orphans(read_call_tables(spark, data_dir))


def logical_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys that fan out detail rows, separating exact duplicates from conflicts."""
    return structure.find_duplicate_keys(read_call_tables(spark, data_dir))


def call_header_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find calls whose header module count or list does not match the module rows received."""
    return structure.find_header_mismatches(
        read_calls(spark, data_dir), read_modules(spark, data_dir)
    )


def sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing modules and steps from gaps in their sequence numbers."""
    return structure.find_sequence_gaps(
        read_modules(spark, data_dir), read_steps(spark, data_dir)
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the delay from call end to export, to determine when a day's data is complete."""
    return delivery.compute_export_delays(read_call_tables(spark, data_dir))
