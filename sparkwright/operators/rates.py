"""Grouped outcome rates: rows, positives and the rounded positive percentage per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rate_by_group(
    df: DataFrame,
    keys: Sequence[str | Column],
    flag: str,
    positive: float = 1.0,
    order: bool = False,
) -> DataFrame:
    """Per group: ``total`` rows, ``defaults`` rows whose ``flag`` equals ``positive`` and
    ``per_default = round(defaults * 100 / total)`` rounded half away from zero.

    A plain hash aggregate: partial counts on each task, so a hot group costs no more
    than a cold one. ``order`` sorts by the keys ascending.
    """
    out = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col(flag) == F.lit(positive)).alias("defaults"),
    )
    out = out.withColumn(
        "per_default",
        F.round(F.col("defaults").cast("double") * 100.0 / F.col("total")).cast("bigint"),
    )
    if order:
        out = out.orderBy(*[k if isinstance(k, Column) else F.col(k) for k in keys])
    return out
