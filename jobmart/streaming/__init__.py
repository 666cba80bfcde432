"""Continuous jobs over landed page files and the raw layer (Structured Streaming)."""

from jobmart.streaming.closing import COMPANY_DAY_COUNTS, RUN_COUNTS, count_landed_files

__all__ = [
    "COMPANY_DAY_COUNTS", "RUN_COUNTS", "count_landed_files",
]
