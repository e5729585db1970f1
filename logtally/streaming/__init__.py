"""Structured Streaming jobs that update stored tables with exactly-once semantics across restarts.

These jobs never drop late rows, so state that grows with the number of URLs could never be evicted from
executors. Such state is kept in Parquet tables instead, partitioned by day where it is time-based, and
each batch reads only the partitions it affects. Results with only a few rows per day, such as hourly
counts and daily top-N lists, are simply overwritten.
"""
