"""Column expressions for cleaning raw values.

All helpers return ``Column`` expressions so they stay inside whole-stage
code generation; none of them evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Null tokens recognised by default when loading samples (compared after
# trimming, case-insensitive).
DEFAULT_NULL_TOKENS = ("", "NA", "NULL", "N/A")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_as_null(c) -> Column:
    """Null for strings that are empty after trimming."""
    c = _col(c)
    return F.when(F.trim(c) == "", F.lit(None).cast("string")).otherwise(c)


def code(c) -> Column:
    """Canonical code: trimmed, upper case, blank as null."""
    t = F.upper(F.trim(_col(c)))
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def level(c) -> Column:
    """Canonical category level: trimmed, lower case, blank as null."""
    t = F.lower(F.trim(_col(c)))
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def finite(c) -> Column:
    """The double value, or null when it is NaN or infinite."""
    c = _col(c).cast("double")
    return F.when(F.isnan(c) | (F.abs(c) == float("inf")), F.lit(None).cast("double")).otherwise(c)


def is_missing(c) -> Column:
    """True for null, NaN and infinite values."""
    c = _col(c).cast("double")
    return c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))


def month_start(c) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(F.to_date(_col(c)), "month")


def null_token(c, tokens=DEFAULT_NULL_TOKENS) -> Column:
    """Null when the trimmed, upper-cased string is one of ``tokens``."""
    c = _col(c)
    upper_tokens = [t.strip().upper() for t in tokens]
    return F.when(F.upper(F.trim(c)).isin(upper_tokens), F.lit(None).cast("string")).otherwise(c)


def unit_hash(*cols, salt: str = "") -> Column:
    """Deterministic value in [0, 1) from a hash of the columns.

    The hash depends only on the values, never on partitioning or run, so it
    can drive reproducible splits and samples.
    """
    h = F.xxhash64(F.lit(salt), *[_col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30)


def whole_years(start, end) -> Column:
    """Whole years from date ``start`` to date ``end`` (age at a date).

    A year counts once its anniversary (same month and day) is reached.
    """
    s, e = F.to_date(_col(start)), F.to_date(_col(end))
    before_anniversary = (F.month(e) < F.month(s)) | ((F.month(e) == F.month(s)) & (F.dayofmonth(e) < F.dayofmonth(s)))
    return (F.year(e) - F.year(s) - F.when(before_anniversary, 1).otherwise(0)).cast("int")
