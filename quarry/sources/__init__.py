"""Reading inputs, storing named results and merging deliveries into stored tables."""

from quarry.sources.files import (csv_scan, inline_lookup, read_table,
                                  read_tables)
from quarry.sources.merge import merge_by_key

__all__ = [
    "csv_scan", "inline_lookup", "read_table", "read_tables",
    
    "merge_by_key",
]
