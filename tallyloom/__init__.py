"""Ledger analytics on Spark: validate uploads, maintain a star schema and build reports."""

__version__ = "0.1.0"
