"""Named Parquet tables with atomic commits.

Each write goes to a new folder. A small manifest then lists the active folders, and the table's
catalog view is updated to point to them. Files are never overwritten, so failed writes leave the
table unchanged and running readers are unaffected. Each table supports one writer at a time.
"""

from orderloom.tables.namespace import Namespace
from orderloom.tables.partitioned import PartitionedTable
from orderloom.tables.table import SchemaChangeError, Table
from orderloom.tables.versions import Layout, MissingTableError, TableSpec

__all__ = [
    "Layout",
    "MissingTableError",
    "Namespace",
    "PartitionedTable",
    "SchemaChangeError",
    "Table",
    "TableSpec",
]
