"""File sources for raw exports that arrive as files rather than tables.

Each reader returns the shape the jobs consume, so a job written against the
``*_lines`` tables runs unchanged on a folder of exports. Schemas are declared, never
inferred, so a malformed file cannot change column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under ``path`` as ``line_id, line``; a header is an ordinary line.

    ``line_id`` is unique and rises in file order within a file (the partition index in
    the high bits, the position within the split in the low bits), so "the first line"
    is still the smallest id. Ids have gaps; no extra pass is needed to assign them.
    """
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line")
    )


def read_csv_with_header(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """CSV files with a header line; all columns stay text and names lose their dots."""
    df = spark.read.option("header", True).option("sep", sep).option("inferSchema", False).csv(path)
    return df.withColumnsRenamed({c: c.replace(".", "").lower() for c in df.columns})


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON Lines with a declared schema; lines that do not parse keep their text in ``_corrupt_record``."""
    full = T.StructType([*schema.fields, T.StructField("_corrupt_record", T.StringType())])
    return spark.read.schema(full).option("mode", "PERMISSIVE").json(path)


def write_text_lines(lines: DataFrame, path: str, column: str = "line") -> str:
    """Write one column as plain text, one value per line, replacing earlier output."""
    lines.select(column).write.mode("overwrite").text(path)
    return path
