"""Source tables: fixed schemas, scans, typed views and validation."""

from depotline.sources.readers import Sources, read_table, table_path
from depotline.sources.validate import validate_sources

__all__ = ["Sources", "read_table", "table_path", "validate_sources"]
