"""Jobs that decide by learned models: the points card, the live spam filter and the recommendation backtest."""

from __future__ import annotations

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from sparkwright.operators.segments import better_groups, trait_groups
from sparkwright.plans import ratings, scorecard
from sparkwright.session import run_path
from sparkwright.sources.tables import read_table


def test_groups_must_beat_every_broader_group(spark):
    # Prospects made up for the test: ``b=1`` adds nothing to ``a=1`` or ``c=1``.
    rows = [(1, 1, 1, 1)] * 4 + [(1, 1, 0, 0), (1, 1, 0, 1), (1, 0, None, 1), (0, 1, 0, 0), (0, 1, 1, 0), (0, 0, 0, 0)]
    groups = trait_groups(spark.createDataFrame(rows, "a int, b int, c int, yes int"), ["a", "b", "c"], F.col("yes") == 1).persist()
    found = {";".join(r.traits): (r.n, r.positives) for r in better_groups(groups, parts=5).collect()}
    assert found == {"a=1": (7, 6), "b=1": (8, 5), "c=1": (5, 4), "a=1;c=1": (4, 4)}
    assert better_groups(groups.limit(0)).count() == 0


def test_card_points_follow_from_single_values(spark, sf_dir):
    path = run_path(spark, "test", "card")
    features = scorecard.credit_features_from_rows(scorecard.credit_rows(read_table(spark, sf_dir, "card_lines")))
    decoded = scorecard.decode_codes(spark, features)
    scores = scorecard.score_customers(decoded, path).toPandas()
    card, values = spark.read.parquet(path + "/card").toPandas(), decoded.toPandas().set_index("line_id").loc[scores["line_id"]]
    for feature in scorecard.MODEL_FEATURES:
        ranges = card[card["feature"] == feature]
        assert ranges["points"].nunique() <= 10
        for value, points in zip(values[feature], scores[f"{feature}_points"]):
            fits = ranges[~(ranges["above"] >= value) & ~(ranges["up_to"] < value)]
            assert list(fits["points"]) == [points]
    assert (scores.filter(like="_points").sum(axis=1) == scores["total"]).all()
    chances = scores.sort_values("total")["p_default"]
    assert chances.is_monotonic_decreasing and chances.between(0, 1).all()
    assert (scores.groupby("total")["p_default"].nunique() == 1).all()
    # outcomes on the test side have no influence
    side = scorecard.assign_split(decoded)
    other = side.withColumn("defaulted", F.when(F.col("part") == "train", F.col("defaulted")).otherwise(1 - F.col("defaulted"))).select(decoded.columns)
    again = scorecard.score_customers(other, run_path(spark, "test", "card")).toPandas()
    assert again.set_index("line_id")["p_default"].sort_index().equals(scores.set_index("line_id")["p_default"].sort_index())


def test_card_without_two_outcomes(spark, small_dir):
    decoded = scorecard.decode_codes(spark, scorecard.credit_features_from_rows(scorecard.credit_rows(read_table(spark, small_dir, "card_lines"))))
    alike = scorecard.score_customers(decoded.withColumn("defaulted", F.lit(0.0)), run_path(spark, "test", "card"))
    assert {(r.total, r.p_default) for r in alike.select("total", "p_default").collect()} == {(0, 0.0)}
    assert scorecard.score_customers(decoded.limit(0), run_path(spark, "test", "card")).count() == 0


@pytest.fixture(scope="module")
def messages(spark, sf_dir):
    return read_table(spark, sf_dir, "sms_lines").select("line_id", "line")


def test_backtest_holds_out_by_the_pair_alone(spark, small_dir):
    table = read_table(spark, small_dir, "ratings")
    path = run_path(spark, "test", "backtest")
    found = {(r.user_id, r.item_id): r for r in ratings.backtest(table, path, [(2, 0.1), (3, 5.0)]).collect()}
    rows = {(r.user_id, r.item_id): r.rating for r in ratings.mean_ratings(table).collect()}
    held = {pair for pair in rows if int(hashlib.md5("{},{}".format(*pair).encode()).hexdigest()[:8], 16) % 100 >= 80}
    assert set(found) == held and all(found[pair].rating == rows[pair] for pair in held)
    users, items = ({pair[k] for pair in rows if pair not in held} for k in (0, 1))
    assert all((r.prediction is None) == (u not in users or i not in items) for (u, i), r in found.items())
    errors = {r["rank"]: r.rmse for r in spark.read.parquet(path + "/settings").collect()}
    assert set(errors) == {2, 3}
    model = ratings.ALSModel.load(path + "/model")
    assert model.rank == min(errors, key=errors.get)
    assert ratings.backtest(table.limit(0), run_path(spark, "test", "backtest")).count() == 0
