"""Typed readers for the bank's tables and the raw landing files."""

from vaultsight.sources.tables import SCHEMAS, load_table, read_table, table_path

__all__ = ["SCHEMAS", "load_table", "read_table", "table_path"]
