"""County-level case statistics on Spark: ingestion, enrichment, reports, models and streams."""

__version__ = "0.1.0"
