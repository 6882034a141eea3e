"""Marketplace analytics on Spark: CSV exports to bronze, silver, a star schema and marts."""

__version__ = "0.1.0"
