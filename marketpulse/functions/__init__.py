"""Column expressions: calendar, ratio and log-line helpers."""
