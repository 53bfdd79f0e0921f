"""Readers and writers: Parquet feeds, CSV extracts and deliveries, and the warehouse folder."""
