"""Column expressions for ids, labels, dates, flags and measures, using only Spark built-ins."""
