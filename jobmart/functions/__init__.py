"""Column expressions: cleaning, classification and parsing rules.

Every rule is a built-in Spark expression, so it runs inside whole-stage
codegen on the executors; none is a Python UDF.
"""

from jobmart.functions.calendar import calendar_attributes, date_spine
from jobmart.functions.parsing import (
    date_key,
    epoch_seconds,
    epoch_to_date,
    page_file_parts,
    posting_fields,
    remote_flag,
    run_time_of,
)
from jobmart.functions.text import (
    WHITESPACE,
    experience_level,
    lower_text,
    split_location,
    strip_html,
    strip_ws,
    title_seniority,
)

__all__ = [
    "WHITESPACE", "calendar_attributes", "date_key", "date_spine", "epoch_seconds",
    "epoch_to_date", "experience_level", "lower_text", "page_file_parts", "posting_fields",
    "remote_flag", "run_time_of", "split_location", "strip_html", "strip_ws", "title_seniority",
]
