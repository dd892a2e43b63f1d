"""Readers and writers of the tables the jobs use."""

from tillroll.sources.tables import (
    read_optional_table, read_table, table_exists, table_path, write_table,
)

__all__ = ["read_optional_table", "read_table", "table_exists", "table_path", "write_table"]
