"""Readers for raw export tables and for the stored, loaded tables."""

from viewtrail.sources.raw import RawExports, read_raw_exports
from viewtrail.sources.tables import read_tables, write_table

__all__ = ["RawExports", "read_raw_exports", "read_tables", "write_table"]
