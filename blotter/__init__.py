"""Blotter: batch and streaming analytics over a city's crime records, on PySpark."""

__version__ = "0.1.0"
