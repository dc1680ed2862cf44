"""Schemas, loads, and payment and people reports for a training academy's seven tables."""
