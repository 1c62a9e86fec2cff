"""What a run returns stays readable after later runs; settings reach the estimators."""

from __future__ import annotations

import os

import pytest

from sparkwright.operators.models import assemble, kmeans_until_stable
from sparkwright.plans import cars, credit, ratings

CREDIT = "line_id bigint, custid string, sex int, education int, marriage int, age double"


def test_results_survive_later_runs(spark, small_dir, sf_dir):
    first = cars.car_ingest(spark, small_dir)
    n = first.count()
    assert cars.car_ingest(spark, sf_dir).count() > n == first.count()
    tree = credit.credit_decision_tree(spark, small_dir)
    n = tree.count()
    credit.credit_confusion_matrix(spark, sf_dir).collect()
    assert tree.count() == n


def test_customers_that_are_all_alike_have_no_segments(spark):
    # Customers made up for the test: one value in every demographic column.
    decoded = spark.createDataFrame([(i, f"{i:010d}", 1, 2, 1, 35.0) for i in range(20)], CREDIT)
    names = {"sex": "sex", "education": "education", "marriage": "marriage", "age": "age"}
    decoded = decoded.withColumnsRenamed(dict(zip(names, credit.SEGMENT_FEATURES)))
    segments = credit.segment_customers(spark, decoded)
    assert segments.columns == ["line_id", "custid", "segment"] and segments.count() == 0


def test_kmeans_reports_when_it_has_not_converged(spark):
    points = assemble(spark.range(200).selectExpr("cast(id * id % 97 as double) x", "cast(id % 13 as double) y"), ["x", "y"])
    with pytest.raises(RuntimeError, match="still changed"):
        kmeans_until_stable(points, "features", 5, max_iter=1)


def test_factor_blocks_reach_the_estimator(spark):
    model = ratings.factor_model(37)
    assert (model.getNumUserBlocks(), model.getNumItemBlocks()) == (37, 37)


def test_hand_written_car_and_staff_rows(spark, tmp_path):
    # Catalogue lines made up for the test.
    lines = [cars.DEFAULT_HEADER, "korvan,gas,std,two,sedan,fwd,four,100,5000,20,30,9000", cars.DEFAULT_HEADER, "melta,gas,std,?,wagon,rwd,six,?,4800,18,24,?", "short,line"]
    spark.createDataFrame(list(enumerate(lines, 1)), "line_id bigint, line string").write.parquet(os.path.join(tmp_path, "car_lines.parquet"))
    d = str(tmp_path)
    rows = {r.line_id: r for r in cars.car_ingest(spark, d).collect()}
    assert sorted(rows) == [2, 4]
    assert (rows[2].make, rows[2].hp, rows[2].price, rows[4].hp, rows[4].price, rows[4].mpg_city) == ("korvan", 100, 9000, None, None, 18)
    assert [(r.line_id, r.line) for r in cars.car_cleanse(spark, d).orderBy("line_id").collect()] == [
        (2, "korvan,gas,std,2,sedan,FWD,four,100,5000,20,30,9000"), (4, "melta,gas,std,4,wagon,RWD,six,?,4800,18,24,?"),
    ]
    assert [tuple(r) for r in cars.car_quarantine_lines(spark, d).collect()] == [(5, "short,line", "field_count")]


