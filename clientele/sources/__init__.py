"""Readers with declared schemas and the sinks jobs write to."""

from clientele.sources.tables import read_table

__all__ = ["read_table"]
