"""The nightly load: any portions give the same tables, and a failed run changes none."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sparkwright.plans import nightly
from sparkwright.session import run_path
from sparkwright.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    return {name: read_table(spark, small_dir, name) for name in nightly.SOURCES}


def contents(spark, path):
    rows = {name: sorted(map(repr, nightly.loaded_rows(spark, path, name).collect())) for name in nightly.SOURCES}
    return rows, sorted(map(repr, nightly.rejected_lines(spark, path).collect())), sorted(nightly.load_report(spark, path).collect())


def test_portions_give_the_same_tables_as_one_run(spark, tables):
    whole, portions = run_path(spark, "test", "nightly"), run_path(spark, "test", "nightly")
    assert not any(contents(spark, whole)[0].values())
    nightly.load_lines(spark, tables, whole)
    nightly.load_lines(spark, {name: lines.where("line_id % 3 = 1") for name, lines in tables.items()}, portions)
    nightly.load_lines(spark, tables, portions)
    expected = contents(spark, whole)
    assert contents(spark, portions) == expected
    for source, n_read, n_dropped, n_rejected, n_loaded in expected[2]:
        assert n_read == tables[source].count() == n_dropped + n_rejected + n_loaded and n_loaded == len(expected[0][source])
    assert len(expected[1]) == sum(row.n_rejected for row in expected[2]) > 0


def test_failed_and_empty_runs_change_nothing(spark, tables):
    path = run_path(spark, "test", "nightly")
    nightly.load_lines(spark, {name: lines.where("line_id % 2 = 0") for name, lines in tables.items()}, path)
    before = contents(spark, path)
    broken = tables["staff_json"].withColumn("json", F.raise_error(F.lit("broken on purpose")).cast("string"))
    with pytest.raises(Exception, match="broken on purpose"):
        nightly.load_lines(spark, tables | {"staff_json": broken}, path)
    nightly.load_lines(spark, {name: lines.where("line_id % 2 = 0") for name, lines in tables.items()}, path)
    assert contents(spark, path) == before
    assert len(nightly.log_entries(spark, path, nightly.RUN)) == len(nightly.SOURCES)
