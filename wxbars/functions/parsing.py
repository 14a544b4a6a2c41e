"""Strict parsers for the text fields of raw CSV price feeds.

Every parser returns NULL for NULL input and is guarded by a regular
expression, so ANSI mode never raises on dirty text and `NaN`, `1.5d` or
`1,020.50` (which a plain cast would accept or choke on) are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month/day/four-digit year with one- or two-digit month and day.
US_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
US_DATE_FORMAT = "M/d/yyyy"
# A plain decimal: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# Volume in thousands: a plain decimal with an optional, case-sensitive K.
VOLUME_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?K?$"
# Change: a plain decimal with an optional trailing percent sign.
PERCENT_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?%?$"


def clean_text(c: Column | str) -> Column:
    """Text with leading and trailing white space removed."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_us_date(c: Column | str) -> Column:
    """Strict M/d/yyyy date; anything else (ISO, day-first, blank) is NULL."""
    t = clean_text(c)
    return F.when(t.rlike(US_DATE_PATTERN), F.try_to_date(t, US_DATE_FORMAT))


def parse_decimal(c: Column | str) -> Column:
    """A plain decimal as a double, or NULL when the text is not one."""
    t = clean_text(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_volume(c: Column | str) -> Column:
    """Volume in thousands: drop a trailing K and always multiply by 1,000."""
    t = clean_text(c)
    return F.when(t.rlike(VOLUME_PATTERN),
                  F.regexp_replace(t, "K$", "").try_cast("double") * F.lit(1000.0))


def parse_percent(c: Column | str) -> Column:
    """A percentage as a fraction: drop a trailing % and divide by 100."""
    t = clean_text(c)
    return F.when(t.rlike(PERCENT_PATTERN),
                  F.regexp_replace(t, "%$", "").try_cast("double") / F.lit(100.0))


def is_valid(c: Column | str, parsed: Column) -> Column:
    """True when the field is NULL (missing is allowed) or parses."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | parsed.isNotNull()
