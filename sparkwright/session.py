"""Session helpers: the shared output folder and a local session for tests and tools."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


SHARED_DIR_KEY = "sparkwright.shared.dir"
NAMESPACE_KEY = "sparkwright.namespace"


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors, as named by ``spark.checkpoint.dir``.

    Jobs write landed tables, models and stream checkpoints below it so that lost
    executors never take results with them. The setting belongs to the cluster and is
    read from the session. Local runs and tests, where it is unset, name a folder with
    ``use_checkpoint_dir``; without either, writing jobs raise an error, since a folder
    that only one machine sees would lose their results.
    """
    path = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.conf.get(SHARED_DIR_KEY, None)
    if not path:
        raise ValueError(f"Set {CHECKPOINT_DIR_KEY} to a folder that the driver and all executors share")
    return path


def output_path(spark: SparkSession, *parts: str) -> str:
    """Path below the shared folder, e.g. ``output_path(spark, 'credit', 'rows')``.

    When the session sets ``sparkwright.namespace``, outputs go below a folder of that
    name, so separate runs (test sessions, benchmark repetitions, environments) share the
    cluster's folder without sharing tables, models or stream checkpoints.
    """
    namespace = spark.conf.get(NAMESPACE_KEY, None)
    return posixpath.join(shared_dir(spark), "sparkwright", *([namespace] if namespace else []), *parts)


def run_path(spark: SparkSession, *parts: str) -> str:
    """A new path below the shared folder on every call, so no run changes what an earlier one returned."""
    return output_path(spark, *parts, f"run-{uuid.uuid4().hex}")


def use_checkpoint_dir(spark: SparkSession, path: str) -> None:
    """Use ``path`` as the shared folder when the cluster names none (local runs and tests).

    ``spark.checkpoint.dir`` itself is fixed when the context starts, so the choice is
    recorded as a session setting that ``shared_dir`` reads.
    """
    if spark.conf.get(CHECKPOINT_DIR_KEY, None):
        return
    spark.conf.set(SHARED_DIR_KEY, path)


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "sparkwright") -> SparkSession:
    """A local session with the settings the jobs expect (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
