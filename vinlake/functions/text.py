"""Scalar column expressions used to clean, validate and compare values.

Every function returns a built-in Spark ``Column`` expression, so all of
the cleaning runs inside whole-stage code generation on the executors.
Text is trimmed of the space character only: tabs and no-break spaces
are data, not padding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: ColumnOrName) -> Column:
    """Strip leading and trailing spaces (U+0020) only."""
    return F.trim(_col(c))


def blank_to_null(c: ColumnOrName) -> Column:
    """Trimmed value, or NULL when nothing but spaces remains."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def is_blank(c: ColumnOrName) -> Column:
    """True when the value is NULL or empty after trimming; never NULL."""
    return blank_to_null(c).isNull()


def normalize_code(c: ColumnOrName) -> Column:
    """Trim, remove every '.', and turn an empty result into NULL."""
    return F.nullif(F.replace(F.trim(_col(c)), F.lit("."), F.lit("")), F.lit(""))


def compare_key(c: ColumnOrName) -> Column:
    """Comparison form of a code: trimmed and upper-cased, so that codes
    compare ignoring case while the stored value keeps its spelling."""
    return F.upper(F.trim(_col(c)))


def digits_exactly(c: ColumnOrName, n: int) -> Column:
    """True when the value is exactly ``n`` ASCII digits; NULL stays NULL.

    ``\\z`` anchors at the true end of input, so a trailing newline does
    not pass as it would with ``$``.
    """
    return _col(c).rlike(f"^[0-9]{{{n}}}\\z")


def is_access_key(c: ColumnOrName) -> Column:
    """True when the trimmed value is a 44-digit access key; never NULL."""
    return F.coalesce(digits_exactly(F.trim(_col(c)), 44), F.lit(False))


def parse_year(c: ColumnOrName) -> Column:
    """Year text to a small integer when it is exactly four digits after
    trimming ('0999' gives 999); anything else gives NULL."""
    t = F.trim(_col(c))
    return F.when(digits_exactly(t, 4), t.cast("smallint"))


def four_digit_year(c: ColumnOrName) -> Column:
    """Keep a stored year only if its decimal text has four digits, so 999
    and 24 become NULL while 2024 stays."""
    v = _col(c)
    return F.when(digits_exactly(v.cast("string"), 4), v.cast("smallint"))


def pad_code(c: ColumnOrName, width: int = 10) -> Column:
    """Numeric code as text, left-padded with zeros to ``width``; longer
    text is cut to ``width`` characters."""
    return F.lpad(_col(c).cast("string"), width, "0")


def first_char(c: ColumnOrName) -> Column:
    """First character of the trimmed value."""
    return F.substring(F.trim(_col(c)), 1, 1)


# Values written to origem_chassi: chassis starting with a letter are
# imported, chassis starting with a digit are built in the country.
ORIGIN_IMPORTED = "Importado"
ORIGIN_NATIONAL = "Nacional"


def chassis_origin(c: ColumnOrName) -> Column:
    """'Importado' for an ASCII letter first, 'Nacional' for an ASCII digit,
    NULL for anything else (such as '#', an accented letter or blank)."""
    fc = first_char(c)
    return (
        F.when(fc.rlike("^[A-Za-z]\\z"), F.lit(ORIGIN_IMPORTED))
        .when(fc.rlike("^[0-9]\\z"), F.lit(ORIGIN_NATIONAL))
        .otherwise(F.lit(None).cast("string"))
    )


def changed(old: ColumnOrName, new: ColumnOrName) -> Column:
    """Null-safe test that a value would change."""
    return ~_col(old).eqNullSafe(_col(new))


def width_exceeded(c: ColumnOrName, width: int) -> Column:
    """True when the text has more characters than ``width``; never NULL."""
    return F.coalesce(F.char_length(_col(c)) > F.lit(width), F.lit(False))


def timestamp_ntz(value) -> Column:
    """A zone-free timestamp literal from a Python datetime: its text is
    cast, so neither the machine's nor the session's time zone shifts it."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def duration_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole seconds between two timestamps, truncated."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))
