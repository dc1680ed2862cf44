"""Batch jobs that load the warehouse and keep its stored tables up to date."""
