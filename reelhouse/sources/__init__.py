"""Scans and sinks: source tables, bronze JSON, Parquet layers, the SQL catalog, HTTP."""
