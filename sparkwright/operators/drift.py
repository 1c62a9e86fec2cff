"""How far the values of a table have moved from one batch to the next."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwright.operators.ranking import ranked

BINS = 10
#: Shares below this count as this, so an empty bin has a finite logarithm.
LEAST_SHARE = 0.0001


def quantile_cuts(values: DataFrame, path: str, bins: int = BINS) -> dict[str, list[float]]:
    """Exact cuts of each column from rows (``column_name``, ``value``): cut k is the smallest value with k of ``bins`` parts at or below it.

    All columns are put in order together by many tasks; only the ``bins - 1`` cuts of each reach the driver.
    """
    placed = ranked(values.where("value is not null"), [F.asc("column_name"), F.asc("value")], path)
    counts = placed.groupBy("column_name").agg(F.min("rank").alias("first"), F.count(F.lit(1)).alias("n")).collect()
    places = {row.first - 1 + (k * row.n + bins - 1) // bins: None for row in counts for k in range(1, bins)}
    found = {row["rank"]: row.value for row in placed.where(F.col("rank").isin(list(places))).select("rank", "value").collect()}
    return {row.column_name: [found[row.first - 1 + (k * row.n + bins - 1) // bins] for k in range(1, bins)] for row in counts}


def population_shift(rows: DataFrame, batch: str, columns: Sequence[str], path: str) -> DataFrame:
    """``batch, column_name, n, psi``: the population stability index of each column against the first batch.

    The smallest batch name is the base. Its deciles cut the values into bins (a value's bin is the number of
    cuts below it; nulls have their own). The index adds up (p - q) * ln(p / q) over the bins, p being the
    batch's share of rows in a bin and q the base's. An empty table has no rows.
    """
    base = rows.agg(F.min(batch)).first()[0]
    long = rows.select(batch, F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])))
    cuts = quantile_cuts(long.where(F.col(batch) == F.lit(base)).select("column_name", "value"), path)
    above = F.lit(None).cast("int")
    for column, values in cuts.items():
        number = sum((F.col("value") > F.lit(v)).cast("int") for v in values)
        above = F.when(F.col("column_name") == column, number).otherwise(above)
    # a column without any value in the base has no cuts: all its values share bin 0
    place = F.when(F.col("value").isNull(), F.lit(-1)).otherwise(F.coalesce(above, F.lit(0)))
    counts = long.groupBy(batch, "column_name", place.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    per = counts.groupBy(batch, "column_name").agg(F.sum("n").alias("n"), F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("bins"))
    first = per.where(F.col(batch) == F.lit(base)).select("column_name", F.col("n").alias("base_n"), F.col("bins").alias("base_bins"))
    share = lambda bins, b, n: F.greatest(F.coalesce(F.try_element_at(bins, b), F.lit(0)) / F.col(n), F.lit(LEAST_SHARE))
    term = lambda b: (share(F.col("bins"), b, "n") - share(F.col("base_bins"), b, "base_n")) * F.log(share(F.col("bins"), b, "n") / share(F.col("base_bins"), b, "base_n"))
    psi = F.aggregate(F.sequence(F.lit(-1), F.lit(BINS - 1)), F.lit(0.0), lambda total, b: total + term(b))
    return per.join(first, "column_name").select(batch, "column_name", "n", psi.alias("psi"))
