"""Batch loading of raw log files: quarantine, strict and resumable loads, rollup upserts and data quality checks."""
