"""Small extracts of the source tables, each demonstrating one library feature."""
