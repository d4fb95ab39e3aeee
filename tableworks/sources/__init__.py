"""Reading and writing tables: Parquet folders, JDBC databases and text exports."""

from tableworks.sources.parquet import read_declared, read_tables, scan_table, table_path, write_table

__all__ = ["read_declared", "read_tables", "scan_table", "table_path", "write_table"]
