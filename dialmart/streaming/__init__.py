"""Structured Streaming jobs that incrementally update warehouse tables as files arrive.

Rows can arrive arbitrarily late and must never be dropped, so no job can use a watermark. To avoid
an unbounded state store, most jobs use their own tables as state, reading and rewriting only the
partitions affected by each micro-batch. Spark replays the last batch after a restart, so every job
is idempotent, even if that batch was partially applied.
"""
