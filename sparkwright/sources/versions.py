"""Tables that are kept between runs and replaced as a whole.

Every change writes a complete new version into a folder of its own. A one-line entry in the table's
log then makes it the current one. Until that entry is there, readers see the version before, so a job
that fails half-way changes nothing. Old versions stay until somebody deletes their folders. One job at a time may
change a table.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession

LOG = "version bigint, folder string"


def log_entries(spark: SparkSession, path: str, schema: str) -> list[Row]:
    """The entries in the log of what is kept at ``path``; none before the first one."""
    try:
        return spark.read.schema(schema).json(posixpath.join(path, "log")).collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def log_entry(spark: SparkSession, path: str, rows: list[tuple], schema: str) -> None:
    """Add ``rows`` to the log in one file, so all of them appear at once."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").json(posixpath.join(path, "log"))


def _newest(spark: SparkSession, path: str) -> tuple[int, str | None]:
    return max(((entry.version, entry.folder) for entry in log_entries(spark, path, LOG)), default=(0, None))


def current_version(spark: SparkSession, path: str) -> DataFrame | None:
    """The table kept at ``path``; None before its first version."""
    folder = _newest(spark, path)[1]
    return spark.read.parquet(posixpath.join(path, folder)) if folder else None


def publish_version(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as the next version of the table at ``path``, make it the current one and return it."""
    spark, version = rows.sparkSession, _newest(rows.sparkSession, path)[0] + 1
    folder = f"version-{version:08d}-{uuid.uuid4().hex[:8]}"
    rows.write.parquet(posixpath.join(path, folder))
    log_entry(spark, path, [(version, folder)], LOG)
    return spark.read.schema(rows.schema).parquet(posixpath.join(path, folder))
