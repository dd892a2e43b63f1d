"""Reusable column expressions.

Every helper returns a Spark ``Column`` built from built-in functions, so
whole-stage code generation covers it and no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# White space removed by ``strip_ws``: ASCII white space plus the Unicode
# space characters, matching a full ``str.strip()``.
WHITESPACE_CLASS = (r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
_STRIP_PATTERN = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The same characters as a plain set: every character Python's str.isspace() accepts.
WHITESPACE_CHARS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
                    + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000")


def strip_ws(c) -> Column:
    """Remove leading and trailing white space of any kind (tabs, newlines...).

    ``btrim`` with an explicit character set, no regular expression.  Most texts
    begin and end with a visible ASCII character and stay as they are, which is
    much quicker to see than to trim them.
    """
    text = _col(c)
    visible = lambda end: (end >= "!") & (end <= "~")
    return F.when(visible(F.substring(text, 1, 1)) & visible(F.substring(text, -1, 1)), text).otherwise(
        F.btrim(text, F.lit(WHITESPACE_CHARS)))


def day_diff(later, earlier) -> Column:
    """Whole elapsed days (floor of 24-hour periods) from ``earlier`` to ``later``."""
    micros = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("long")


def round_half_up(c, places: int) -> Column:
    """Round half away from zero on the decimal value, not on the binary double.

    The value is first snapped to 9 decimal places, which removes the noise of
    floating-point summation order, so an exact half (such as 0.125 reached
    as 0.12499999999) rounds the same way whatever order the sum took.
    """
    return F.round(_col(c).cast("decimal(38,9)"), places).cast("double")


def quantile_bucket(rank, n, q: int) -> Column:
    """Equal-frequency bucket 1..q of a 1-based ``rank`` among ``n`` rows.

    bucket = max(1, ceil((rank - 1) * q / (n - 1))), 1 when n = 1; computed in
    integer arithmetic so edges never depend on floating point.
    """
    r, n = _col(rank).cast("long"), _col(n).cast("long")
    num = (r - 1) * q
    ceil_div = F.floor((num + n - 2) / (n - 1)).cast("long")
    return (F.when(n <= 1, F.lit(1))
            .otherwise(F.greatest(F.lit(1).cast("long"), ceil_div))).cast("int")


def customer_number(c="CustomerID") -> Column:
    """Numeric value of a customer id (ids are digit strings)."""
    return _col(c).cast("long")


def normalize_customer_id(c) -> Column:
    """Trim white space and drop one trailing '.0' (ids exported as floats)."""
    trimmed = strip_ws(_col(c))
    cleaned = F.regexp_replace(trimmed, r"\.0$", "")
    return F.when(cleaned == "", F.lit(None).cast("string")).otherwise(cleaned)


def safe_ratio(num, den) -> Column:
    """num / den, null when the denominator is zero or null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
