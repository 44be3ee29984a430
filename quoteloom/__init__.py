"""Quoteloom: ingestion, entity resolution and monitoring of coin quotes and news on Apache Spark."""

__version__ = "0.1.0"
