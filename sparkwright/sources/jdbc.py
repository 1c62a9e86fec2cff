"""Copying a whole table from a relational database into the lake with parallel range reads.

Spark splits a numeric (or date) column's ``[lower, upper]`` range into ``partitions``
strides and issues one ``SELECT ... WHERE col >= a AND col < b`` per task, so the copy
scales with the number of executors instead of funnelling through one connection. Rows
outside the bounds are still read (by the first and last stride); the bounds only shape
the split. The bounds come from one ``min``/``max`` query pushed to the database.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def column_bounds(spark: SparkSession, url: str, table: str, column: str, props: Mapping[str, str]) -> tuple:
    """Smallest and largest value of ``column``, computed by the database itself."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=dict(props)).collect()[0]
    return row["lo"], row["hi"]


def read_table_in_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    partitions: int,
    props: Mapping[str, str],
    fetch_size: int = 10_000,
) -> DataFrame:
    """The whole table, read by ``partitions`` parallel range queries on ``partition_column``."""
    lo, hi = column_bounds(spark, url, table, partition_column, props)
    options = {**props, "fetchsize": str(fetch_size)}
    if lo is None:
        return spark.read.jdbc(url, table, properties=options)
    return spark.read.jdbc(
        url, table, column=partition_column, lowerBound=lo, upperBound=hi,
        numPartitions=max(1, partitions), properties=options,
    )


def copy_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    out_path: str,
    partitions: int = 64,
    props: Mapping[str, str] | None = None,
) -> str:
    """Copy ``table`` to Parquet at ``out_path``; a rerun replaces the previous copy."""
    df = read_table_in_ranges(spark, url, table, partition_column, partitions, props or {})
    df.write.mode("overwrite").parquet(out_path)
    return out_path
