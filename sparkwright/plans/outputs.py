"""Small written outputs shared by the jobs: model summaries and reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from sparkwright.session import output_path


def write_table(df: DataFrame, path: str) -> str:
    """Overwrite ``path`` with ``df`` as Parquet, so reruns replace rather than append."""
    df.write.mode("overwrite").parquet(path)
    return path


def write_summary(spark: SparkSession, name: str, values: Mapping[str, object]) -> str:
    """Record a model's small facts (depth, node count, accuracy, ...) as a one-row JSON table."""
    path = output_path(spark, "summaries", name)
    row = {k: (float(v) if isinstance(v, float) else v) for k, v in values.items()}
    spark.createDataFrame([row]).coalesce(1).write.mode("overwrite").json(path)
    return path
