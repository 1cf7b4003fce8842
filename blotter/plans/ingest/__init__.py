"""Ingestion of raw CSV deliveries: parsing, validation and conversion to Parquet."""
