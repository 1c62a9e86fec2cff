"""Column profiles and correlations, each in a single aggregation pass.

Both operators build one ``agg`` over all requested columns (partial aggregation on
every task, one tiny final merge) and then reshape the one-row result into one row per
column with ``inline``. The input is scanned once however many columns are profiled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Names of the numeric columns of ``df`` in schema order, minus ``exclude``."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC) and f.name not in exclude]


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: non-null count ``n``, ``mean``, sample ``stddev``, ``min``, ``max``.

    Unlike ``DataFrame.describe`` the statistics stay typed. ``stddev`` is null when
    ``n < 2`` and all statistics are null when ``n`` is 0.
    """
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"sd{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
        ]
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n{i}").cast("bigint").alias("n"),
            F.col(f"mean{i}").alias("mean"),
            F.col(f"sd{i}").alias("stddev"),
            F.col(f"min{i}").alias("min"),
            F.col(f"max{i}").alias("max"),
        )
        for i, c in enumerate(columns)
    ]
    return df.agg(*aggs).select(F.inline(F.array(*structs)))


def pearson(x, y):
    """Pearson correlation over rows where both are non-null.

    Null when fewer than two such rows or when either side has zero variance there
    (the built-in ``corr`` divides by zero instead). Clamped to [-1, 1] against rounding.
    """
    xx = F.when(y.isNotNull(), x.cast("double"))
    yy = F.when(x.isNotNull(), y.cast("double"))
    r = F.try_divide(F.covar_samp(xx, yy), F.stddev_samp(xx) * F.stddev_samp(yy))
    # greatest/least skip nulls, so the clamp applies only to a defined coefficient.
    return F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def correlate_with(df: DataFrame, target: str, columns: Sequence[str]) -> DataFrame:
    """One row per column: ``column_name`` and its Pearson ``corr`` with ``target``."""
    t = F.col(target)
    aggs = [pearson(F.col(c), t).alias(f"c{i}") for i, c in enumerate(columns)]
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("corr")) for i, c in enumerate(columns)
    ]
    return df.agg(*aggs).select(F.inline(F.array(*structs)))


def standardize(df: DataFrame, columns: Sequence[str], suffix: str = "_z", zero_sd: float | None = None) -> DataFrame:
    """Add ``(x - mean) / sample stddev`` columns named ``<c><suffix>``.

    Means and deviations come from one aggregation over all rows, used as a single
    scalar subquery (a struct of all statistics, computed once and reused), so the rows
    are neither joined nor collected. When a deviation is 0 the scaled value is
    ``zero_sd`` (null by default).
    """
    stats = df.agg(
        F.struct(
            *[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(columns)],
            *[F.stddev_samp(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(columns)],
        ).alias("stats")
    ).scalar()
    fallback = F.lit(zero_sd).cast("double") if zero_sd is not None else F.lit(None).cast("double")
    # One reference to the subquery; the scaled columns read its fields.
    with_stats = df.withColumn("__stats", stats)
    scaled = {}
    for i, c in enumerate(columns):
        m, s = F.col(f"__stats.m{i}"), F.col(f"__stats.s{i}")
        scaled[f"{c}{suffix}"] = F.when(s != 0, (F.col(c).cast("double") - m) / s).otherwise(fallback)
    return with_stats.withColumns(scaled).drop("__stats")
