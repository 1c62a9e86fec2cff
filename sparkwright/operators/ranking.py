"""Positions in a global order, found by many tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ranked(rows: DataFrame, order: Sequence[Column], path: str, name: str = "rank") -> DataFrame:
    """``rows`` with their place (1, 2, 3, ...) in ``order`` as bigint column ``name``, kept at ``path``.

    Tasks sort one range of the order each and number their own rows. What comes before a range is the
    sum of the counts of earlier ranges, a table of one row per task. The numbered rows are written
    first, so rows that tie keep the places they were given.
    """
    numbered = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("__at", F.monotonically_increasing_id())
    numbered.write.parquet(path)
    numbered = rows.sparkSession.read.schema(numbered.schema).parquet(path)
    # the upper bits of the number are the task's, the lower 33 count its rows from 0
    task, at = F.shiftright("__at", 33), F.col("__at").bitwiseAND((1 << 33) - 1)
    counts = sorted(numbered.groupBy(task.alias("task")).agg(F.count(F.lit(1)).alias("n")).collect())
    before, total = [], 0
    for task_id, n in counts:
        before.append((task_id, total))
        total += n
    offsets = rows.sparkSession.createDataFrame(before, "__task bigint, __before bigint")
    placed = numbered.withColumn("__task", task).join(F.broadcast(offsets), "__task")
    return placed.select(*rows.columns, (F.col("__before") + at + 1).alias(name))
