"""Spark data warehouse for a clothing retailer: ETL, data quality, inventory and reporting."""

__version__ = "0.1.0"
