"""Group values and connected groups, without gathering a group in one task.

A key may hold a third of all rows. So rows of a key are dealt into parts, each part is reduced, and
the parts' few results are reduced again. What a row learns about its group comes back by part.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwright.session import run_path

#: Parts that the rows of one key are dealt into.
PARTS = 64


def with_group_value(rows: DataFrame, group: str, member: str, name: str, value: Column, total: Callable[[str], Column]) -> DataFrame:
    """``rows`` with column ``name``: the aggregate ``value`` over all rows of the same ``group``.

    ``total`` joins the values of parts (``F.sum`` for counts). ``member`` tells a group's rows apart and
    decides their part. Rows whose group is null are left out.
    """
    dealt = rows.withColumn("__part", F.pmod(F.xxhash64(member), F.lit(PARTS)))
    parts = dealt.groupBy(group, "__part").agg(value.alias(name))
    totals = parts.groupBy(group).agg(total(name).alias(name))
    return dealt.join(parts.select(group, "__part").join(totals, group), [group, "__part"]).select(*rows.columns, name)


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest node, of every node of the links (``a``, ``b``).

    Every pass hangs the neighbours of a node below the smallest of them, first the larger and then the
    smaller ones, until nothing changes. Chains of any length take logarithmically many passes. Each
    pass is a table in the shared folder, so a lost executor repeats one pass at most.
    """
    stars = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _hung(both).where("below > a").select(F.col("below").alias("a"), "b")
        smaller = _hung(larger.where("a <> b").distinct())
        hung = smaller.select(F.col("below").alias("a"), "b").unionByName(smaller.select("a", "b"))
        path = run_path(links.sparkSession, "connected")
        hung.where("a <> b").distinct().write.parquet(path)
        stars = links.sparkSession.read.schema(hung.schema).parquet(path)
        after = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
        before = after


def _hung(links: DataFrame) -> DataFrame:
    """Each link's ``a`` and other end ``below``, with ``b``, the smallest of ``a`` and all its neighbours."""
    ends = links.select("a", F.col("b").alias("below"))
    least = with_group_value(ends, "a", "below", "least", F.min("below"), F.min)
    return least.select("a", "below", F.least("a", "least").alias("b"))
