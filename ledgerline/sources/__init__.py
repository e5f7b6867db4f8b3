"""Scans and sinks: Parquet tables, landed API payloads, CSV exports, JDBC."""
