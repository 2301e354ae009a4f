"""Declared schemas, readers and sinks for the hospital tables."""

from carepath.sources.schemas import DECLARED, REQUIRED, MissingColumnsError
from carepath.sources.tables import HospTables, open_tables, read_source, read_raw
from carepath.sources.sinks import materialize, read_parquet, write_parquet

__all__ = [
    "DECLARED", "REQUIRED", "MissingColumnsError", "HospTables", "open_tables", "read_source",
    "read_raw", "materialize", "read_parquet", "write_parquet",
]
