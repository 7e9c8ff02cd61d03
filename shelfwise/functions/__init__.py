"""Column expressions: dates, ratios and text helpers, all built from Spark's own functions."""
