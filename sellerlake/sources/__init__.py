"""Readers and writers of the stored tables and raw feeds."""

from sellerlake.sources.tables import read_table, read_tables, table_path, write_table

__all__ = ["read_table", "read_tables", "table_path", "write_table"]
