"""Reading and writing tables: Parquet folders, CSV text, schema checks and work folders."""

from retailmine.sources.columns import require_columns, require_rows, resolve_columns
from retailmine.sources.tables import read_table
from retailmine.sources.workspace import new_work_dir

__all__ = ["new_work_dir", "read_table", "require_columns", "require_rows", "resolve_columns"]
