"""B2B sales analytics, lead enrichment and data quality on Apache Spark."""

__version__ = "0.1.0"
