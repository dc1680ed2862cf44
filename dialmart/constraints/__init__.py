"""Batch jobs for key, default and value constraints, which Parquet tables don't enforce."""
