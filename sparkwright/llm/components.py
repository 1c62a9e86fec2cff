"""Connected components of a link table by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwright.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node in ``links`` (a, b).

    Each pass hangs every node below the smallest node it can see, once for its larger and once
    for its smaller neighbours, until all point at their component's smallest node. That takes
    logarithmically many passes. Links are only ever aggregated or joined by node, and every
    pass is a table in the shared folder, so no step holds a component.
    """
    stars = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        stars = _hung(both, F.col("b") > F.col("a"))
        stars = _hung(stars, F.lit(True)).unionByName(stars.groupBy("a").agg(F.min("b").alias("b"))).where("a <> b").distinct()
        stars = written(stars, "stars")
        after = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = after


def _hung(links: DataFrame, moved) -> DataFrame:
    """The neighbours b of every a, of those ``moved`` says, linked to the smallest of a and its neighbours."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    joined = links.join(least, "a").where(moved)
    return joined.select(F.col("b").alias("a"), F.least("a", "least").alias("b")).where("a <> b").distinct()
