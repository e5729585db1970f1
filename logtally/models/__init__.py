"""Models fitted to log data: spelling variant clusters, forecasts, recurring URLs, daily seasonality and bot detection."""
