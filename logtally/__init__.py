"""Statistics over large, time-stamped search logs on Apache Spark."""

from logtally.functions.periods import MalformedPeriod, Period, parse_period
from logtally.operators.periods import count, popular

__all__ = ["MalformedPeriod", "Period", "count", "parse_period", "popular"]
