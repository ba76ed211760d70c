"""Ball-by-ball cricket analytics on Spark: loading, quality checks, marts, reports, models and live feeds."""

__version__ = "0.1.0"
