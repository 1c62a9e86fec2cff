"""Profiles, correlations, standardisation, rates and metrics against brute-force Python."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F
from sparkwright.operators.profile import correlate_with, describe_columns, standardize
from sparkwright.operators.rates import rate_by_group


def test_describe_with_nulls_and_single_values(spark):
    df = spark.createDataFrame([(1.0, None, 5.0), (3.0, None, None), (None, None, None)], "a double, b double, c double")
    got = {r["column_name"]: r for r in describe_columns(df, ["a", "b", "c"]).collect()}
    assert got["a"]["n"] == 2 and got["a"]["mean"] == 2.0 and math.isclose(got["a"]["stddev"], math.sqrt(2))
    assert got["b"]["n"] == 0 and got["b"]["mean"] is None and got["b"]["max"] is None
    assert got["c"]["n"] == 1 and got["c"]["stddev"] is None and got["c"]["min"] == 5.0


def test_correlation_pairs_nulls_and_constant_columns(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=50)
    y = 2 * x + rng.normal(size=50)
    rows = [(float(a), float(b), 1.0) for a, b in zip(x, y)] + [(None, 5.0, 1.0)]
    df = spark.createDataFrame(rows, "x double, y double, k double")
    got = {r["column_name"]: r["corr"] for r in correlate_with(df, "y", ["x", "y", "k"]).collect()}
    assert math.isclose(got["x"], float(np.corrcoef(x, y)[0, 1]), rel_tol=1e-9)
    assert got["y"] == 1.0
    assert got["k"] is None


def test_standardize_zero_mean_unit_deviation(spark):
    df = spark.createDataFrame([(float(i), 7.0) for i in range(10)], "x double, c double")
    out = standardize(df, ["x", "c"])
    stats = out.agg(F.avg("x_z"), F.stddev_samp("x_z"), F.count("c_z")).collect()[0]
    assert abs(stats[0]) < 1e-12 and math.isclose(stats[1], 1.0) and stats[2] == 0
    assert standardize(df, ["c"], zero_sd=0.0).agg(F.max("c_z")).collect()[0][0] == 0.0


def test_rate_by_group_rounds_half_away(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 0.0), ("b", 0.0), ("b", 0.0), ("b", 0.0), ("b", 0.0),
                                ("b", 0.0), ("b", 0.0), ("b", 0.0), ("b", 1.0)], "g string, d double")
    got = {r["g"]: (r["total"], r["defaults"], r["per_default"]) for r in rate_by_group(df, ["g"], "d").collect()}
    assert got == {"a": (2, 1, 50), "b": (8, 1, 13)}


def _brute_weighted_f1(pairs):
    labels = sorted({a for a, _ in pairs})
    n = len(pairs)
    total = 0.0
    for c in labels:
        tp = sum(1 for a, p in pairs if a == c and p == c)
        pred = sum(1 for _, p in pairs if p == c)
        act = sum(1 for a, _ in pairs if a == c)
        prec = tp / pred if pred else 0.0
        rec = tp / act
        f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
        total += f1 * act / n
    return total
