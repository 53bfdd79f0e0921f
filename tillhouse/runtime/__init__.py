"""Spark runtime utilities for the jobs: sessions, shared storage and concurrent actions."""
