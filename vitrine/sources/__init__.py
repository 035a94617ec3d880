"""Readers and writers at the edges of every job."""

from vitrine.sources.tables import RAW_SCHEMAS, RawTables, read_table

__all__ = ["RAW_SCHEMAS", "RawTables", "read_table"]
