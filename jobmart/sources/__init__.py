"""Sources and sinks: warehouse tables and landed page files."""

from jobmart.sources.pages import (
    day_file_problems,
    explode_page_postings,
    page_file_lineage,
    read_landing_folder,
    read_page_content,
    unreadable_pages,
)
from jobmart.sources.tables import append_table, read_input, read_table, replace_table, table_path

__all__ = [
    "append_table", "day_file_problems", "explode_page_postings", "page_file_lineage",
    "read_input", "read_landing_folder", "read_page_content", "read_table", "replace_table",
    "table_path", "unreadable_pages",
]
