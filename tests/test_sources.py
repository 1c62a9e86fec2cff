"""File sources and sinks: exact round trips through text, CSV and JSON files."""

from __future__ import annotations

import os

import pytest
import tempfile

from pyspark.sql import functions as F

from sparkwright.plans import cars
from sparkwright.sources.files import read_csv_with_header, read_text_lines, write_text_lines
from sparkwright.sources.tables import read_table
from tests.conftest import data_root


def test_text_round_trip_keeps_every_line(spark):
    d = os.path.join(data_root(), "sf0.01")
    out = tempfile.mkdtemp(prefix="text-")
    lines = read_table(spark, d, "car_lines")
    cars.export_tab_text(lines, os.path.join(out, "tab"))
    back = read_text_lines(spark, os.path.join(out, "tab")).select(F.col("line").alias("line_tab"))
    expect = cars.tab_lines(lines).select("line_tab")
    assert back.count() == expect.count() and back.exceptAll(expect).count() == 0


def test_single_text_file_keeps_file_order(spark):
    out = tempfile.mkdtemp(prefix="order-")
    path = os.path.join(out, "lines.txt")
    with open(path, "w") as fh:
        fh.write("H1,H2\n" + "".join(f"{i},x\n" for i in range(100)))
    lines = read_text_lines(spark, path)
    first = lines.orderBy("line_id").first()["line"]
    assert first == "H1,H2" and lines.select("line_id").distinct().count() == 101


def test_csv_header_names_lose_dots(spark):
    out = tempfile.mkdtemp(prefix="csv-")
    d = os.path.join(data_root(), "sf0.01")
    write_text_lines(read_table(spark, d, "flower_lines").orderBy("line_id").limit(20), os.path.join(out, "f"))
    df = read_csv_with_header(spark, os.path.join(out, "f"))
    assert df.columns == ["sepallength", "sepalwidth", "petallength", "petalwidth", "species"]


def test_header_must_come_first(spark):
    from sparkwright.plans import cars as car_jobs
    from sparkwright.sources.tables import header_line

    # Catalogue lines made up for the test, without a header line.
    lines = spark.createDataFrame([(1, "korvan,gas,std,two,sedan,fwd,four,100,5000,20,30,9000")], "line_id bigint, line string")
    with pytest.raises(ValueError, match="header"):
        header_line(lines, car_jobs.DEFAULT_HEADER)
    assert header_line(lines.where("false"), car_jobs.DEFAULT_HEADER) == car_jobs.DEFAULT_HEADER


