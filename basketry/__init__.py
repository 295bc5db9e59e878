"""Basketry: a retail data warehouse and analytics, implemented as PySpark jobs."""

__version__ = "0.1.0"
