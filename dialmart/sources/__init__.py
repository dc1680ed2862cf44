"""Schemas, file readers and warehouse tables."""
