"""Readers and writers: stored tables, text, delimited files, JSON, libsvm,
Hadoop sequence files, save modes and SQL over file paths."""

from tablework.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
