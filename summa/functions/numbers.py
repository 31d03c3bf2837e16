"""Column expressions for marks: validation, parsing and printing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits, optional fraction.
DECIMAL_REGEX = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# A floating-point literal as a Java float parser reads it: sign, digits,
# fraction, exponent, or the words NaN and Infinity.
FLOAT_LITERAL_REGEX = r"^[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)$"

# The most fraction digits tried when printing a float in plain notation.
_MAX_FRACTION_DIGITS = 17


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_control(s: Column | str) -> Column:
    """Trim every character up to U+0020 from both ends, as Java's ``trim`` does."""
    return F.regexp_replace(_col(s), r"^[\x00-\x20]+|[\x00-\x20]+$", "")


def is_decimal(s: Column | str) -> Column:
    """True when the trimmed text is a decimal number; false for null."""
    return F.coalesce(trim_control(s).rlike(DECIMAL_REGEX), F.lit(False))


def is_float_literal(s: Column | str) -> Column:
    """True when the trimmed text is a floating-point literal; false for null."""
    return F.coalesce(trim_control(s).rlike(FLOAT_LITERAL_REGEX), F.lit(False))


def to_float(s: Column | str) -> Column:
    """The trimmed text as a 32-bit float, null when it does not parse."""
    return trim_control(s).try_cast("float")


def format_float(x: Column | str) -> Column:
    """Print a float in the shortest decimal that reads back as the same float.

    The result is plain notation with at least one fraction digit
    (``7.5``, ``8.333333``, ``10.0``, ``10000000.0``).  The value is rounded
    half-to-even to 1, 2, ... fraction digits and the first rounding that converts back to
    the same float is printed.  NaN and infinities print as Spark does.
    """
    x = _col(x).cast("float")
    d = x.cast("double")
    printed = None
    for digits in range(_MAX_FRACTION_DIGITS, 0, -1):
        rounded = F.bround(d, digits)
        text = rounded.cast(f"decimal(38,{digits})").cast("string")
        fits = rounded.cast("float") == x
        printed = F.when(fits, text) if printed is None else F.when(fits, text).otherwise(printed)
    special = F.isnan(x) | (F.abs(d) >= 1e20) | F.isnull(x) | (x == 0)
    return F.when(special, x.cast("string")).otherwise(F.coalesce(printed, x.cast("string")))
