"""Numeric parsing and rounding.

Raw exports hold numbers as text with blanks, ``?``, ``n/a`` and other junk. A plain
cast is too lenient (the JVM accepts ``1d``, ``NaN`` or hex floats) and raises under ANSI
mode, so text is tested against a decimal pattern first and only then cast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. ``\z`` (not ``$``) so a trailing line break never passes.
DECIMAL_CORE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
DECIMAL_PATTERN = r"^" + DECIMAL_CORE + r"\z"
# A whole number: optional sign and digits only.
WHOLE_PATTERN = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal(text: Column | str, trim: bool = True) -> Column:
    """True when the (trimmed) text spells a decimal number; false for null."""
    t = F.trim(_col(text)) if trim else _col(text)
    return F.coalesce(t.rlike(DECIMAL_PATTERN), F.lit(False))


def parse_decimal(text: Column | str, trim: bool = True) -> Column:
    """The double the (trimmed) text spells, else null. ``5`` and ``5.0`` both give 5.0."""
    t = F.trim(_col(text)) if trim else _col(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_whole(text: Column | str, trim: bool = True) -> Column:
    """The bigint the (trimmed) text spells when it is a whole number, else null."""
    t = F.trim(_col(text)) if trim else _col(text)
    return F.when(t.rlike(WHOLE_PATTERN), t.try_cast("bigint"))


def round_half_even(c: Column | str, scale: int = 0) -> Column:
    """Banker's rounding (2.5 -> 2, 3.5 -> 4), as Python 3's ``round``."""
    return F.bround(_col(c), scale)


def round_half_away(c: Column | str, scale: int = 0) -> Column:
    """Rounding half away from zero (2.5 -> 3, -2.5 -> -3), as SQL ``ROUND``."""
    return F.round(_col(c), scale)


def round_to_multiple(c: Column | str, step: float, half_even: bool = True) -> Column:
    """Nearest multiple of ``step`` (not the floor): ``round(x / step) * step``."""
    scaled = _col(c) / F.lit(float(step))
    # rint rounds doubles like bround, without a decimal number for each; adding 0.0 turns -0.0 into 0.0
    rounded = F.rint(scaled) + F.lit(0.0) if half_even else round_half_away(scaled)
    return rounded * F.lit(float(step))


def row_mean(cols: Sequence[Column | str]) -> Column:
    """Mean across columns of one row: left-to-right sum divided by the column count."""
    total = _col(cols[0])
    for c in cols[1:]:
        total = total + _col(c)
    return total / F.lit(float(len(cols)))
