"""Global order, group values, connected groups, drift and ordered pairs against plain Python."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from sparkwright.operators.drift import population_shift
from sparkwright.operators.groups import connected, with_group_value
from sparkwright.operators.ranking import ranked
from sparkwright.plans.bank import call_order
from sparkwright.session import run_path


def test_ranks_follow_the_order_over_many_tasks(spark):
    values = [random.Random(1).randrange(50) for _ in range(3000)]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int").repartition(7)
    got = ranked(rows, [F.desc("v"), F.asc("id")], run_path(spark, "test", "ranks")).collect()
    want = sorted(enumerate(values), key=lambda r: (-r[1], r[0]))
    assert sorted((r["rank"], r.id, r.v) for r in got) == [(k, i, v) for k, (i, v) in enumerate(want, 1)]


def test_ranks_of_nothing(spark):
    assert ranked(spark.createDataFrame([], "v int"), [F.asc("v")], run_path(spark, "test", "ranks")).count() == 0


def test_group_values_of_a_crowded_group(spark):
    rows = spark.createDataFrame([("hot", i) for i in range(5000)] + [("b", 7), ("b", 9), (None, 1)], "g string, id int")
    got = with_group_value(rows, "g", "id", "least", F.min("id"), F.min)
    assert got.groupBy("g", "least").count().collect() and {tuple(r) for r in got.groupBy("g", "least").count().collect()} == {("hot", 0, 5000), ("b", 7, 2)}


def test_connected_groups_match_a_search(spark):
    rnd = random.Random(5)
    chain = [(i, i + 1) for i in range(1000, 1200)]
    star = [(5000, 5001 + i) for i in range(2000)]
    loose = [(rnd.randrange(300), rnd.randrange(300)) for _ in range(150)]
    links = [*chain, *star, *loose, (3000, 3000)]
    rnd.shuffle(links)
    parent = {n: n for link in links for n in link}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    got = {r.node: r.component for r in connected(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert got == {n: root(n) for n in linked}


def test_tenths_of_a_ranking_with_ties(spark):
    chances = [(i, float(i % 2), round(random.Random(i).random(), 1)) for i in range(137)]
    got = call_order(spark.createDataFrame(chances, "line_id bigint, outcome_flag double, p_response double"), run_path(spark, "test", "calls"))
    want = sorted(chances, key=lambda r: (-r[2], r[0]))
    assert {r.line_id: r.tenth for r in got.collect()} == {r[0]: math.ceil(10 * (k + 1) / 137) for k, r in enumerate(want)}


def test_shift_of_a_small_table(spark):
    # base: 1 to 10 and a null; the later batch has ties, a null and a value beyond the base
    rows = [("a", float(v)) for v in range(1, 11)] + [("a", None), ("b", 1.0), ("b", 1.0), ("b", 99.0), ("b", None)]
    got = {r.batch: r for r in population_shift(spark.createDataFrame(rows, "batch string, v double"), "batch", ["v"], run_path(spark, "test", "shift")).collect()}
    terms = lambda pq: sum((p - q) * math.log(p / q) for p, q in pq)
    want = terms([(0.5, 1 / 11), (0.25, 1 / 11), (0.25, 1 / 11)] + [(0.0001, 1 / 11)] * 8)
    assert (got["a"].n, got["a"].psi, got["b"].n) == (11, 0.0, 4)
    assert got["b"].psi == pytest.approx(want)
