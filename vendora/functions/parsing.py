"""Reading numbers and dates out of feed text without failing a job.

All helpers are built-in Spark expressions (no Python UDF), so they stay inside
whole-stage code generation.  Under ANSI mode a plain ``cast`` of bad text raises;
these use ``try_cast`` so unreadable values become NULL instead.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F, types as T

# Text is first read into this wide decimal: 20 integer and 18 fractional digits, so
# plain ('12.50', ' 12') and exponent ('1e2') forms parse exactly; 'NaN', 'Infinity',
# '1,5', 'N/A' and '' do not parse and give NULL.
_WIDE = T.DecimalType(38, 18)

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wide_decimal(text) -> Column:
    """Trimmed text as DECIMAL(38,18), NULL when it is not a plain or exponent decimal."""
    return F.trim(_col(text)).try_cast(_WIDE)


def parse_decimal(text, precision: int = 10, scale: int = 2) -> Column:
    """Text → DECIMAL(precision, scale), rounded half-up; NULL when unreadable or too large."""
    return F.round(wide_decimal(text), scale).try_cast(T.DecimalType(precision, scale))


def parse_whole(text, to_type: str = "int") -> Column:
    """Text → integer; NULL when unreadable, not a whole number ('2.5') or out of range.

    '2.0' and '1e2' are whole (2 and 100), which a direct integer cast would reject.
    """
    d = wide_decimal(text)
    return F.when(d == F.floor(d), d.try_cast(to_type))


def parse_iso_date(text) -> Column:
    """Text → DATE only when written exactly yyyy-MM-dd and a real calendar date."""
    t = _col(text)
    return F.when(t.rlike(_ISO_DATE), t.try_cast("date"))


def is_blank(text) -> Column:
    """True for non-null text that is empty or only white space (spaces, tabs, line breaks)."""
    t = _col(text)
    return t.isNotNull() & t.rlike(r"^\s*$")
