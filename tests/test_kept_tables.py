"""Kept tables: merging exports in any order, repeatedly, and after a failure."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sparkwright.plans import credit
from sparkwright.session import output_path, run_path
from sparkwright.sources.tables import read_table
from sparkwright.sources.versions import current_version, publish_version


@pytest.fixture(scope="module")
def rows(spark, small_dir):
    return spark.read.parquet(credit.write_table(credit.credit_rows(read_table(spark, small_dir, "card_lines")), run_path(spark, "test", "rows")))


def test_any_order_of_exports_gives_the_same_customers(spark, rows):
    exports = sorted(r[0] for r in rows.select("batch_name").distinct().collect())
    tables = []
    for order in (exports, exports[::-1], [exports[2], *exports, exports[0]]):
        path = run_path(spark, "test", "customers")
        for name in order:
            table = credit.merge_customers(rows.where(F.col("batch_name") == name), path)
        tables.append(sorted(table.collect()))
    assert tables[0] == tables[1] == tables[2]
    assert [r.custid for r in tables[0]] == sorted({r.custid for r in rows.select("custid").collect()})


def test_a_failed_version_leaves_the_old_one(spark):
    path = run_path(spark, "test", "kept")
    assert current_version(spark, path) is None
    publish_version(spark.range(3), path)
    with pytest.raises(Exception, match="broken on purpose"):
        publish_version(spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("broken on purpose"))).alias("id")), path)
    assert sorted(r.id for r in current_version(spark, path).collect()) == [0, 1, 2]
    publish_version(current_version(spark, path).where("id > 0"), path)
    assert sorted(r.id for r in current_version(spark, path).collect()) == [1, 2]


def test_monthly_run_writes_and_replaces_its_outputs(spark, small_dir):
    first = sorted(credit.credit_monthly_run(spark, small_dir).collect())
    base = credit._kept_path(spark, "monthly_run", small_dir)
    assert sorted(credit.credit_monthly_run(spark, small_dir).collect()) == first
    assert spark.read.parquet(os.path.join(base, "scores")).count() == len(first)
    assert spark.read.parquet(os.path.join(base, "drift")).where("psi < 0").count() == 0
    assert spark.read.parquet(os.path.join(base, "quality")).count() == 1
    assert os.path.isdir(os.path.join(base, "model")) and base.startswith(output_path(spark))


def test_a_single_export_has_nothing_to_learn_from(spark, rows):
    features = credit.credit_features_from_rows(rows.where(F.col("batch_name") == rows.agg(F.min("batch_name")).first()[0]), keep=["batch_name"])
    decoded = credit.decode_codes(spark, features, keep=["batch_name"])
    assert credit.score_newest_export(decoded, run_path(spark, "test", "model"), run_path(spark, "test", "scores")).count() == 0
