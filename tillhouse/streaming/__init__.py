"""Structured Streaming queries for incremental warehouse processing.

Each function takes a stream of raw rows and starts a query. By default, the query processes all
available data and then stops. On restart, it resumes from its checkpoint.
"""

from collections.abc import Mapping
from types import MappingProxyType

Trigger = Mapping[str, bool | str]

AVAILABLE_NOW: Trigger = MappingProxyType({"availableNow": True})
