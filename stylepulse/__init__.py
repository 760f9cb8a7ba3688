"""Seller style analytics on Spark: conform marketplace exports and build per-style reports."""

__version__ = "0.1.0"
