"""Column expressions, all independent of the session time zone, and executor-side Arrow conversions."""
