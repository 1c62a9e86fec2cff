"""Column building blocks: number parsing, rounding, row means and text splitting.

All are ``Column -> Column`` compositions of built-in functions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from sparkwright.functions.numeric import (
    parse_decimal,
    parse_whole,
    round_half_away,
    round_half_even,
    round_to_multiple,
    row_mean,
)
from sparkwright.functions.text import field, split_fields, strip_quotes

__all__ = [
    "field",
    "parse_decimal",
    "parse_whole",
    "round_half_away",
    "round_half_even",
    "round_to_multiple",
    "row_mean",
    "split_fields",
    "strip_quotes",
]
