"""Readers and writers for ledger tables: Parquet, delimited text, JSON, JDBC."""
