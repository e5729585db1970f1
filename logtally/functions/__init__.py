"""Column expressions for timestamps, log lines, period prefixes, request paths, URLs and response bodies."""
