"""Spark jobs for an IVR call data warehouse and an academy database with constraint validation."""

__version__ = "0.1.0"
