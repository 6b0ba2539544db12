"""Readers and writers: declared-schema table scans, CSV and JSON exports."""

from tillroll.sources.delimited import MissingColumnError, read_csv
from tillroll.sources.tables import SCHEMAS, Tables, read_orders_with, read_table, table_path

__all__ = ["SCHEMAS", "MissingColumnError", "Tables", "read_csv", "read_orders_with", "read_table", "table_path"]
