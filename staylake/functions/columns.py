"""Column expressions shared by the cleaning rules, KPIs and features.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
BLANK_PATTERN = r"(?U)^\s*$"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(c) -> Column:
    """Text of exactly the form YYYY-MM-DD naming a real day becomes a date; anything else null.

    Empty text, other layouts, surrounding spaces and impossible days (2024-02-30) give null.
    """
    text = col(c).cast("string")
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def blank_to_null(c) -> Column:
    """Empty or white-space-only text (any Unicode space, tabs included) becomes null; the rest is kept as is."""
    return F.when(~col(c).rlike(BLANK_PATTERN), col(c))


def is_blank(c) -> Column:
    return col(c).rlike(BLANK_PATTERN)


def allowlist_or_null(c, values) -> Column:
    """Keeps a value only if it is exactly one of ``values``."""
    return F.when(col(c).isin(*values), col(c))


def negative_to_null(c) -> Column:
    """Negative numbers become null; zero stays."""
    return F.when(col(c) >= 0, col(c))


def null_safe_differs(c, value) -> Column:
    """True unless the value equals ``value``; a null counts as different."""
    return ~col(c).eqNullSafe(F.lit(value))


def round_half_even(c, digits: int = 2) -> Column:
    """Rounds a double half-to-even on its binary value (1/32 * 100 gives 3.12)."""
    scale = float(10 ** digits)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def ratio_or_zero(numerator, denominator) -> Column:
    """numerator / denominator as double when the denominator is above 0, else 0."""
    num = col(numerator).cast("double")
    den = col(denominator).cast("double")
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def weekday_monday0(c) -> Column:
    """Day of week with Monday 0 and Sunday 6."""
    return F.weekday(col(c))


def season_of_month(month) -> Column:
    """Dec-Feb Winter, Mar-May Spring, Jun-Aug Summer, anything else (null too) Autumn."""
    m = col(month)
    return (F.when(m.isin(12, 1, 2), F.lit("Winter"))
            .when(m.isin(3, 4, 5), F.lit("Spring"))
            .when(m.isin(6, 7, 8), F.lit("Summer"))
            .otherwise(F.lit("Autumn")))


def unit_hash(seed: int, *cols) -> Column:
    """A repeatable number in [0, 1) from a seed and the given columns (xxhash64)."""
    h = F.xxhash64(F.lit(seed), *[col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))
