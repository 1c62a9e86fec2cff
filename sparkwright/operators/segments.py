"""Groups of rows, described by a few of their traits, that do better than every broader group."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def trait_groups(rows: DataFrame, columns: Sequence[str], positive: Column, most: int = 3) -> DataFrame:
    """``traits, n, positives`` of every group of rows that share up to ``most`` values of different ``columns``.

    ``traits`` is an array of ``column=value`` in the order of ``columns``; the group of all rows has none. Nulls
    are no traits. Equal rows are counted first, so only different ones are dealt to their groups.
    """
    alike = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"), F.count_if(positive).alias("positives"))
    own = alike.select(F.array(*[F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in columns]).alias("own"), "n", "positives")
    choices = [c for size in range(most + 1) for c in combinations(range(len(columns)), size)]
    chosen = F.explode(F.from_json(F.lit(str([list(c) for c in choices])), "array<array<int>>"))
    dealt = own.select("own", "n", "positives", chosen.alias("chosen"))
    dealt = dealt.select(F.transform("chosen", lambda i: F.get("own", i)).alias("traits"), "n", "positives")
    full = dealt.where(~F.exists("traits", lambda t: t.isNull()))
    return full.groupBy("traits").agg(F.sum("n").alias("n"), F.sum("positives").alias("positives"))


def better_groups(groups: DataFrame, parts: int = 100) -> DataFrame:
    """Those of ``trait_groups`` with at least one in ``parts`` of all rows and a higher rate than every broader group.

    Broader groups are those described by only some of the traits, down to all rows. Rates are compared as
    products of whole numbers, so equal ones never pass for higher. Each choice of columns has at most
    ``parts`` large groups, so what is compared stays small however many rows there are.
    """
    total = groups.where(F.size("traits") == 0).select("n").scalar()
    large = groups.where(F.col("n") * parts >= total)
    some = F.expr("transform(sequence(0, shiftleft(1, size(traits)) - 2), m -> filter(traits, (t, i) -> shiftright(m, i) % 2 = 1))")
    pairs = large.where(F.size("traits") > 0).select("traits", "n", "positives", F.explode(some).alias("broader"))
    broader = large.select(F.col("traits").alias("broader"), F.col("n").alias("m"), F.col("positives").alias("p"))
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    higher = exact("positives") * exact("m") > exact("p") * exact("n")
    found = pairs.join(broader, "broader").groupBy("traits", "n", "positives").agg(F.bool_and(higher).alias("higher"))
    return found.where("higher").drop("higher")
