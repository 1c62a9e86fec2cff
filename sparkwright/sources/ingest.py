"""Landing parsed lines as a typed table plus a quarantine.

Parsers in ``plans`` classify each raw line in one projection: typed columns plus a
``reason`` that is null for valid lines. ``land`` writes both outcomes in a single pass
over the input, as one Parquet dataset partitioned by ``status``:

* ``status=accepted`` – the typed rows (the raw line is not kept),
* ``status=rejected`` – ``line_id``, the raw ``line`` and the ``reason``.

One pass matters at scale: the raw text is read once, never cached, and each task
streams its rows straight into the two partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ACCEPTED = "accepted"
REJECTED = "rejected"


def accepted(classified: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Typed rows of the valid lines."""
    return classified.where(F.col("reason").isNull()).select(*columns)


def rejected(classified: DataFrame) -> DataFrame:
    """Quarantine: ``line_id``, raw ``line`` and ``reason`` of every invalid line."""
    return classified.where(F.col("reason").isNotNull()).select("line_id", "line", "reason")


@dataclass(frozen=True)
class Landed:
    """Where a landed ingest lives, its schema and how many lines went where."""

    path: str
    columns: tuple[str, ...]
    counts: dict[str, int]
    schema: T.StructType

    def _read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path)

    def rows(self, spark: SparkSession) -> DataFrame:
        return self._read(spark).where(F.col("status") == ACCEPTED).select(*self.columns)

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return self._read(spark).where(F.col("status") == REJECTED).select("line_id", "line", "reason")


def land(
    spark: SparkSession,
    lines: DataFrame,
    classified: DataFrame,
    columns: Sequence[str],
    path: str,
) -> Landed:
    """Write typed rows and quarantine in one pass and report read/dropped/rejected/accepted counts.

    ``lines`` is the raw input (for the read count), ``classified`` the parser output
    without the lines that the format drops outright (headers, junk markers).
    """
    out_cols = list(dict.fromkeys(["line_id", *columns]))
    status = F.when(F.col("reason").isNull(), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED))
    outcome = classified.select(
        *[F.col(c) for c in out_cols],
        F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
        F.col("reason"),
        status.alias("status"),
    )
    outcome.write.mode("overwrite").partitionBy("status").parquet(path)
    # The declared schema also reads an empty landing (no status folders) as zero rows.
    landed = spark.read.schema(outcome.schema).parquet(path)
    by_status = {r["status"]: r["n"] for r in landed.groupBy("status").agg(F.count("*").alias("n")).collect()}
    n_read = lines.count()
    n_acc = int(by_status.get(ACCEPTED, 0))
    n_rej = int(by_status.get(REJECTED, 0))
    counts = {"read": n_read, "dropped": n_read - n_acc - n_rej, "rejected": n_rej, "accepted": n_acc}
    spark.createDataFrame(list(counts.items()), "outcome string, n bigint").coalesce(1).write.mode(
        "overwrite"
    ).json(path + "_counts")
    return Landed(path=path, columns=tuple(out_cols), counts=counts, schema=outcome.schema)
