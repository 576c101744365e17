"""Readers and writers for landed event data."""

from clickweave.sources.tables import read_table

__all__ = ["read_table"]
