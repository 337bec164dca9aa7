"""Column expressions and time helpers used across the jobs."""

from tidewatch.functions.columns import (
    blank_key, hash_kind, joined_distinct, norm_hash, not_equal_or_null, present,
    scope_label, strip_ws, yes_no,
)
from tidewatch.functions.time import TimeWindow, bucket_end, bucket_index, bucket_start, stamp

__all__ = [
    "blank_key", "hash_kind", "joined_distinct", "norm_hash", "not_equal_or_null", "present",
    "scope_label", "strip_ws", "yes_no",
    "TimeWindow", "bucket_end", "bucket_index", "bucket_start", "stamp",
]
