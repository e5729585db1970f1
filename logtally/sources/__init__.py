"""Readers and writers for Parquet tables, text logs, atomically published table sets and scratch space."""
