"""Raw table scans with declared schemas, and versioned stored layers."""

from shoplens.sources.raw import raw_path, read_raw
from shoplens.sources.schemas import RAW_SCHEMAS
from shoplens.sources.store import TableStore

__all__ = ["RAW_SCHEMAS", "TableStore", "raw_path", "read_raw"]
