"""Text helpers for delimited lines."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_fields(text: Column | str, sep: str) -> Column:
    """Split on every ``sep``, keeping empty and trailing fields (``c`` separators give ``c + 1`` fields)."""
    col = F.col(text) if isinstance(text, str) else text
    return F.split(col, re.escape(sep), -1)


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a split array, null when the line is shorter."""
    return F.get(fields, index)


def strip_quotes(text: Column | str) -> Column:
    """Remove every double quote."""
    col = F.col(text) if isinstance(text, str) else text
    return F.replace(col, F.lit('"'), F.lit(""))


def count_fields(text: Column | str, sep: str = ",") -> Column:
    """Number of ``sep``-separated fields, empty ones included, without building an array."""
    col = F.col(text) if isinstance(text, str) else text
    return F.length(col) - F.length(F.replace(col, F.lit(sep), F.lit(""))) + F.lit(1)


def with_fields(df, text: Column | str, sep: str, name: str = "f"):
    """Add the split fields of ``text`` as array column ``name``, evaluated once per row.

    Validity checks reference many fields of one split. A plain projection would be
    inlined by the optimizer into each pushed-down predicate, splitting the same line once
    per reference; producing the array through a one-element ``explode`` (a generator)
    keeps it a computed column that predicates read instead of recompute.
    """
    return df.select("*", F.explode(F.array(split_fields(text, sep))).alias(name))
