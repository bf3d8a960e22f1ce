"""Table access: declared-schema scans, snapshot store and run log."""

from vinlake.sources.tables import TableStore, read_table, table_path

__all__ = ["TableStore", "read_table", "table_path"]
