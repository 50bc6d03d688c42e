"""Column-level helpers built only from Spark's built-in expressions (they stay inside codegen)."""

from fathom.functions.strings import (
    blank_to_null,
    default_blank,
    digits_only,
    fallback_code,
    format_elapsed,
    format_percent,
    leading_key,
    mask_postal,
    split_fields,
    valid_identifier,
)
from fathom.functions.time import local_wallclock, parse_event_time, utc_date, utc_offset_minutes

__all__ = [
    "blank_to_null",
    "default_blank",
    "digits_only",
    "fallback_code",
    "format_elapsed",
    "format_percent",
    "leading_key",
    "local_wallclock",
    "mask_postal",
    "parse_event_time",
    "split_fields",
    "utc_date",
    "utc_offset_minutes",
    "valid_identifier",
]
