"""Tillhouse: a retail data warehouse on PySpark.

Profiles, validates and casts four text feeds (stores, products, customers and sales), merges them
into a star schema that tracks history, and builds reports. See the README for the package layout.
"""

__version__ = "0.1.0"
