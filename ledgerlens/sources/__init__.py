"""Sources: stored tables and statement-file lines."""

from ledgerlens.sources.tables import TABLE_NAMES, Tables, read_table, table_path

__all__ = ["TABLE_NAMES", "Tables", "read_table", "table_path"]
