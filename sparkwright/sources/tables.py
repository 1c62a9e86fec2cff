"""Reading the raw input tables.

Every input is one Parquet dataset per table below a data folder. Reads are lazy, so
Catalyst prunes columns and pushes filters into the scan of whatever the job uses.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<data_dir>/<name>.parquet``, one file or a folder of them.

    The scan's own split settings (``spark.sql.files.*``) decide how it is spread over tasks.
    """
    return spark.read.parquet(table_path(data_dir, name))


def first_line(lines: DataFrame, order_col: str = "line_id", text_col: str = "line") -> str | None:
    """Text of the first line in file order (smallest ``order_col``).

    A distributed top-1 (``TakeOrderedAndProject``): each task keeps its own minimum,
    so only one row per partition reaches the driver.
    """
    row = lines.select(order_col, text_col).orderBy(order_col).limit(1).collect()
    return row[0][text_col] if row else None


def header_line(lines: DataFrame, default: str, sep: str = ",") -> str:
    """The export's header: its first line, which must name the columns of ``default`` in any order.

    An empty table has the header ``default``. Anything else in the first place is an error: a data
    line read as the header would give columns wrong names without a sign.
    """
    first = first_line(lines)
    if first is None:
        return default
    if sorted(first.split(sep)) != sorted(default.split(sep)):
        raise ValueError(f"The first line should be a header with the columns {default}, not {first[:200]!r}")
    return first
