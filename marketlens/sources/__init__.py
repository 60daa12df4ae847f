"""Table schemas, readers for stored tables and export files, and report writers."""

from marketlens.sources.schema import SCHEMAS, Marketplace, conform
from marketlens.sources.tables import load_parquet, read_table, table_path

__all__ = ["SCHEMAS", "Marketplace", "conform", "load_parquet", "read_table", "table_path"]
