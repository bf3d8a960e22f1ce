"""Column-level functions: cleaning, validation and comparison keys."""

from vinlake.functions.text import (
    ORIGIN_IMPORTED,
    ORIGIN_NATIONAL,
    blank_to_null,
    changed,
    chassis_origin,
    compare_key,
    digits_exactly,
    duration_seconds,
    first_char,
    four_digit_year,
    is_access_key,
    is_blank,
    normalize_code,
    pad_code,
    parse_year,
    timestamp_ntz,
    trim_spaces,
    width_exceeded,
)

__all__ = [
    "ORIGIN_IMPORTED",
    "ORIGIN_NATIONAL",
    "blank_to_null",
    "changed",
    "chassis_origin",
    "compare_key",
    "digits_exactly",
    "duration_seconds",
    "first_char",
    "four_digit_year",
    "is_access_key",
    "is_blank",
    "normalize_code",
    "pad_code",
    "parse_year",
    "timestamp_ntz",
    "trim_spaces",
    "width_exceeded",
]
