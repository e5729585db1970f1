"""Exact reports on a log and the API requests made against it.

Every report starts with a hash aggregation whose grouping key includes a time bucket or the URL, so
hot URLs and busy hours are partially aggregated before the shuffle. Window functions then run over these
aggregates, whose size per partition is bounded by the number of time buckets rather than by traffic volume.
"""
