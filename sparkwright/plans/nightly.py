"""Nightly load of all raw text sources into typed tables that appear together.

Every run writes its new lines into a folder of its own, one part per source with typed rows and
rejected lines. A single entry in the load's log then publishes all seven parts at once. Until that
entry is there readers see the tables as before, so a failed run changes nothing. Earlier parts are
never rewritten: a night costs what it brings, and a table is the union of its published parts.
One run at a time may load.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkwright.plans import bank, cars, credit, flowers, mpg, sms, staff
from sparkwright.session import output_path
from sparkwright.sources.ingest import ACCEPTED, REJECTED, land
from sparkwright.sources.tables import read_table
from sparkwright.sources.versions import log_entries, log_entry

RUN = "run string, source string, n_read bigint, n_dropped bigint, n_rejected bigint, n_loaded bigint"


@dataclass(frozen=True)
class Source:
    """How the lines of a raw table become typed rows: ``classify`` gives ``columns``, ``line`` and ``reason``."""

    classify: Callable[[DataFrame], DataFrame]
    columns: list[str]


def _messages(lines: DataFrame) -> DataFrame:
    """Messages are never rejected: lines without a label count as spam."""
    return sms.parse_labelled(lines).withColumn("reason", F.lit(None).cast("string"))


# Columns are chosen by name, so exports with another order of columns land in the same table.
SOURCES = {
    "card_lines": Source(credit.classify_card_lines, credit.CREDIT_ROW_COLUMNS),
    "bank_lines": Source(bank.classify_bank_lines, bank.BANK_COLUMNS),
    "sms_lines": Source(_messages, ["line_id", "label", "message"]),
    "car_lines": Source(lambda lines: cars.classify_car_lines(lines, cars.DEFAULT_HEADER), ["line_id", *cars.column_names(cars.DEFAULT_HEADER)]),
    "mpg_lines": Source(mpg.classify_mpg_lines, ["line_id", *mpg.MPG_FIELDS]),
    "flower_lines": Source(lambda lines: flowers.classify_flower_lines(lines, flowers.DEFAULT_HEADER), ["line_id", *flowers.column_names(flowers.DEFAULT_HEADER)]),
    "staff_json": Source(staff.classify_staff_json, staff.STAFF_COLUMNS),
}


def _folder(path: str, run: str, kind: str, name: str) -> str:
    return posixpath.join(path, f"run={run}", f"kind={kind}", f"source={name}")


def _parts(spark: SparkSession, path: str, name: str, kind: str, schema: str | T.StructType) -> DataFrame | None:
    """The published parts of one source; None before the first one."""
    runs = sorted({entry.run for entry in log_entries(spark, path, RUN) if entry.source == name})
    if not runs:
        return None
    return spark.read.schema(schema).option("basePath", path).parquet(*[_folder(path, run, kind, name) for run in runs])


def new_lines(lines: DataFrame, path: str, name: str) -> DataFrame:
    """The lines whose ``line_id`` no published run has taken in from the source ``name``."""
    taken = _parts(lines.sparkSession, path, name, "taken", "line_id bigint")
    return lines if taken is None else lines.join(taken.select(F.col("line_id").alias("__taken")), F.col("line_id").eqNullSafe(F.col("__taken")), "left_anti")


def load_lines(spark: SparkSession, tables: Mapping[str, DataFrame], path: str) -> None:
    """Take the new lines of the raw ``tables``, named as in ``SOURCES``, into the typed tables kept at ``path``.

    Without new lines nothing is published. What a failed run has written stays unpublished.
    """
    run, entries = uuid.uuid4().hex, []
    for name, lines in tables.items():
        source, new = SOURCES[name], new_lines(lines, path, name)
        ids = _folder(path, run, "taken", name)
        new.select("line_id").write.parquet(ids)
        taken = spark.read.schema("line_id bigint").parquet(ids)
        counts = land(spark, taken, source.classify(new), source.columns, _folder(path, run, "rows", name)).counts
        entries.append((run, name, counts["read"], counts["dropped"], counts["rejected"], counts["accepted"]))
    if any(entry[2] for entry in entries):
        log_entry(spark, path, entries, RUN)


def loaded_rows(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The typed table of the source ``name``, all published runs together."""
    source = SOURCES[name]
    text = T.StructType([T.StructField(c, T.StringType()) for c in ("json" if name == "staff_json" else "line", "batch_name")])
    empty = spark.createDataFrame([], T.StructType([T.StructField("line_id", T.LongType()), *text.fields]))
    typed = source.classify(empty).select(*source.columns)
    rows = _parts(spark, path, name, "rows", T.StructType([*typed.schema.fields, T.StructField("status", T.StringType())]))
    return typed if rows is None else rows.where(F.col("status") == ACCEPTED).select(*source.columns)


def rejected_lines(spark: SparkSession, path: str) -> DataFrame:
    """``source, line_id, line, reason`` of every line that the published runs have rejected."""
    schema = "line_id bigint, line string, reason string, status string"
    found = spark.createDataFrame([], "source string, line_id bigint, line string, reason string")
    for name in SOURCES:
        parts = _parts(spark, path, name, "rows", schema)
        if parts is not None:
            found = found.unionByName(parts.where(F.col("status") == REJECTED).select(F.lit(name).alias("source"), "line_id", "line", "reason"))
    return found


def load_report(spark: SparkSession, path: str) -> DataFrame:
    """One row per source over all published runs: ``source, n_read, n_dropped, n_rejected, n_loaded``."""
    counts = [(None, name, 0, 0, 0, 0) for name in SOURCES] + [tuple(entry) for entry in log_entries(spark, path, RUN)]
    return spark.createDataFrame(counts, RUN).groupBy("source").agg(*[F.sum(c).alias(c) for c in ("n_read", "n_dropped", "n_rejected", "n_loaded")])


def nightly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load what is new in all seven raw sources and account for every line taken in so far."""
    path = output_path(spark, "nightly", hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12])
    load_lines(spark, {name: read_table(spark, data_dir, name) for name in SOURCES}, path)
    return load_report(spark, path)
