"""Data quality audits of the call tables for missing, duplicate, inconsistent or late records."""
