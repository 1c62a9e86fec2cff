"""Model jobs: quality gates from their descriptions, laws and closed forms checked by brute force."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkwright.plans import bank, cars, credit, flowers, mpg, ratings
from sparkwright.session import output_path
from sparkwright.sources.tables import read_table
from tests.conftest import data_root


@pytest.fixture(scope="module")
def d():
    return os.path.join(data_root(), "sf0.01")


def _majority_share(df, label):
    counts = [r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()]
    return max(counts) / sum(counts)


def _accuracy(df, label, pred="prediction"):
    return df.agg(F.avg((F.col(label) == F.col(pred)).cast("double"))).collect()[0][0]


def test_decision_tree_gate_and_summary(spark, d):
    scored = credit.credit_decision_tree(spark, d)
    assert _accuracy(scored, "defaulted") >= _majority_share(scored, "defaulted") - 0.01
    facts = spark.read.json(output_path(spark, "summaries", "tree_scores")).collect()[0]
    assert facts["depth"] <= 5
    split = credit.credit_split(spark, d)
    test_ids = split.where("part = 'test'").select("line_id")
    assert scored.join(test_ids, "line_id", "left_anti").count() == 0


def test_forest_probability_law(spark, d):
    scored = credit.credit_random_forest(spark, d)
    assert scored.where(((F.col("p_default") > 0.5) != (F.col("prediction") == 1.0))).count() == 0
    assert scored.where((F.col("p_default") < 0) | (F.col("p_default") > 1)).count() == 0
    assert _accuracy(scored, "defaulted") >= _majority_share(scored, "defaulted") - 0.01


def test_comparison_shares_the_split(spark, d):
    rows = {r["model"]: r for r in credit.credit_classifier_comparison(spark, d).collect()}
    assert set(rows) == {"tree", "forest", "naive_bayes"}
    assert len({r["n_test"] for r in rows.values()}) == 1
    nb = credit.credit_naive_bayes(spark, d)
    assert math.isclose(rows["naive_bayes"]["accuracy"], _accuracy(nb, "defaulted"))


def test_tuned_tree_picks_from_grid(spark, d):
    r = credit.credit_tuned_tree(spark, d).collect()[0]
    assert r["best_depth"] in (4, 5, 6) and 0 <= r["cv_f1"] <= 1 and 0 <= r["test_f1"] <= 1
    assert r["test_accuracy"] >= _majority_share(credit.credit_decision_tree(spark, d), credit.LABEL) - 0.01


def _check_kmeans_law(points, labels):
    k = labels.max() + 1
    means = np.array([points[labels == c].mean(axis=0) for c in range(k)])
    dist = ((points[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    own = dist[np.arange(len(labels)), labels]
    assert (own <= dist.min(axis=1) + 1e-9).all()


def test_credit_segments_are_nearest_to_their_means(spark, d):
    seg = credit.credit_segments(spark, d)
    z = credit.credit_standardize(spark, d)
    pdf = seg.join(z, ["line_id", "custid"]).toPandas()
    cols = ["sex_z", "education_z", "marriage_z", "age_z"]
    _check_kmeans_law(pdf[cols].to_numpy(), pdf["segment"].to_numpy())
    assert set(pdf["segment"]) <= {0, 1, 2, 3}


def test_car_clusters_scaled_values_and_law(spark, d):
    out = cars.car_clusters(spark, d).toPandas()
    enc = cars.car_encode(spark, d).toPandas().set_index("line_id").loc[out["line_id"]]
    for c in cars.CLUSTER_FEATURES:
        x = enc[c].to_numpy()
        sd = x.std(ddof=1)
        expect = (x - x.mean()) / sd if sd else np.zeros_like(x)
        assert np.allclose(out[f"{c}_z"].to_numpy(), expect, atol=1e-9)
    _check_kmeans_law(out[[f"{c}_z" for c in cars.CLUSTER_FEATURES]].to_numpy(), out["cluster"].to_numpy())


def test_bank_pca_matches_numpy(spark, d):
    enc = bank.bank_encode(spark, d).toPandas()
    got = bank.bank_pca(spark, d).toPandas().set_index("line_id").loc[enc["line_id"]]
    x = enc[bank.PCA_FEATURES].to_numpy()
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    top = bank.oriented_components(vecs[:, np.argsort(vals)[::-1][:3]])
    expect = x @ top
    assert np.allclose(got[["pc1", "pc2", "pc3"]].to_numpy(), expect, rtol=1e-6, atol=1e-6 * np.abs(expect).max())


def test_bank_pca_forest_gate(spark, d):
    scored = bank.bank_pca_forest(spark, d)
    assert _accuracy(scored, "outcome_flag") >= _majority_share(scored, "outcome_flag") - 0.01


def test_flower_tree_gate(spark, d):
    scored = flowers.flower_species_tree(spark, d)
    assert _accuracy(scored, "species", "predicted") >= 0.8
    facts = spark.read.json(output_path(spark, "summaries", "flower_species_tree")).collect()[0]
    assert facts["num_nodes"] <= 7


def test_mpg_regression_matches_least_squares(spark, d):
    rows = mpg.mpg_clean(spark, d).toPandas()
    x = np.column_stack([np.ones(len(rows)), rows[mpg.REGRESSORS].to_numpy()])
    beta, *_ = np.linalg.lstsq(x, rows["mpg"].to_numpy(), rcond=None)
    got = {r["term"]: r["value"] for r in mpg.mpg_regression(spark, d).collect()}
    assert np.allclose([got["intercept"], got["acceleration"], got["displacement"], got["weight"]], beta, rtol=1e-6)
    resid = rows["mpg"].to_numpy() - x @ beta
    r2 = 1 - (resid ** 2).sum() / ((rows["mpg"] - rows["mpg"].mean()) ** 2).sum()
    assert math.isclose(got["r2"], r2, rel_tol=1e-6)


def test_mpg_holdout_r2(spark, d):
    rows = mpg.mpg_clean(spark, d).toPandas()
    test = rows[rows["line_id"] % 10 == 9]
    train = rows[rows["line_id"] % 10 != 9]
    x = np.column_stack([np.ones(len(train)), train[mpg.REGRESSORS].to_numpy()])
    beta, *_ = np.linalg.lstsq(x, train["mpg"].to_numpy(), rcond=None)
    pred = np.column_stack([np.ones(len(test)), test[mpg.REGRESSORS].to_numpy()]) @ beta
    r2 = 1 - ((test["mpg"] - pred) ** 2).sum() / ((test["mpg"] - test["mpg"].mean()) ** 2).sum()
    got = mpg.mpg_r2(spark, d).collect()[0]
    assert got["n_test"] == len(test) and got["n_train"] == len(train)
    assert math.isclose(got["r2"], r2, rel_tol=1e-6)


def test_als_factors_and_scores(spark, d):
    users = ratings.als_user_factors(spark, d)
    assert users.where(F.size("factors") != 10).count() == 0
    facts = spark.read.json(output_path(spark, "summaries", "als")).collect()[0]
    assert facts["rmse"] < facts["rating_sd"]
    requests = spark.read.parquet(os.path.join(d, "rating_requests.parquet"))
    assert ratings.als_score_pairs(spark, d).count() == requests.count()
    model, _ = ratings.fit_saved_model(spark, d)
    scores = ratings.score_pairs(model, requests).toPandas()
    uf = {r["id"]: np.array(r["features"]) for r in model.userFactors.collect()}
    itf = {r["id"]: np.array(r["features"]) for r in model.itemFactors.collect()}
    for _, r in scores.iterrows():
        if r["user_id"] in uf and r["item_id"] in itf:
            expect = float(uf[r["user_id"]] @ itf[r["item_id"]])
            assert math.isclose(r["prediction"], expect, rel_tol=1e-5, abs_tol=1e-5)
        else:
            assert math.isnan(r["prediction"])


def test_credit_study_overwrites_on_rerun(spark, d):
    first = credit.credit_study(spark, d).collect()
    study = output_path(spark, "credit", "study")
    sizes = {t: spark.read.parquet(f"{study}/{t}").count() for t in ("features", "decoded", "segments", "model_accuracy")}
    second = credit.credit_study(spark, d).collect()
    assert first == second
    assert first == credit.default_rate_by_marriage_education(spark, d).collect()
    assert sizes == {t: spark.read.parquet(f"{study}/{t}").count() for t in sizes}
    assert sizes["model_accuracy"] == 3


def test_tree_learns_a_planted_rule(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(2000):
        feats = {c: float(rng.integers(0, 10)) for c in credit.MODEL_FEATURES}
        rows.append((i, *feats.values(), 1.0 if feats["avg_pay_dur"] > 4 and feats["age"] < 7 else 0.0))
    schema = "line_id bigint, " + ", ".join(f"{c} double" for c in credit.MODEL_FEATURES) + ", defaulted double"
    framed = credit.assemble(spark.createDataFrame(rows, schema), credit.MODEL_FEATURES)
    model = credit.fit_tree(framed)
    assert model.depth <= 5
    scored = credit.score_predictions(model, framed)
    assert _accuracy(scored, "defaulted") > 0.99


def test_pca_components_are_orthonormal_with_falling_variance(spark, d):
    enc = bank.bank_encode(spark, d)
    components, shares = bank.fit_components(enc)
    assert np.allclose(components.T @ components, np.eye(3), atol=1e-9)
    assert list(shares) == sorted(shares, reverse=True) and 0 < sum(shares) <= 1 + 1e-12
    for j in range(3):
        assert components[np.argmax(np.abs(components[:, j])), j] > 0


def test_mpg_predictions_and_flower_confusion(spark, d):
    pred = mpg.mpg_predictions(spark, d)
    assert pred.where(F.abs(F.col("mpg") - F.col("prediction") - F.col("residual")) > 1e-9).count() == 0
    assert pred.count() == mpg.mpg_r2(spark, d).collect()[0]["n_test"]
    conf = flowers.flower_species_confusion(spark, d)
    assert conf.agg(F.sum("n")).collect()[0][0] == flowers.flower_species_tree(spark, d).count()


def test_recommendations_are_the_best_unrated_items(spark, small_dir):
    given = read_table(spark, small_dir, "ratings")
    model = ratings.fit_factors(ratings.observations(given))
    users = {r.id: np.array(r.features, np.float32) for r in model.userFactors.collect()}
    items = {r.id: np.array(r.features, np.float32) for r in model.itemFactors.collect()}
    rated = {(r.user_id, r.item_id) for r in given.select("user_id", "item_id").distinct().collect()}
    got = {}
    for r in ratings.recommend(model, given, item_block=40).collect():  # several blocks
        got.setdefault(r.user_id, {})[r.pos] = (r.item_id, r.prediction)
    assert set(got) == {u for u in users if any((u, i) not in rated for i in items)}
    for user, found in got.items():
        scores = sorted((float(users[user] @ f) for i, f in items.items() if (user, i) not in rated), reverse=True)[:10]
        assert sorted(found) == list(range(1, len(scores) + 1))
        assert not any((user, item) in rated for item, _ in found.values())
        assert np.allclose([found[p][1] for p in sorted(found)], scores, rtol=1e-5, atol=1e-5)
        assert all(math.isclose(float(users[user] @ items[i]), p, rel_tol=1e-5, abs_tol=1e-5) for i, p in found.values())


def test_tied_items_come_in_the_order_of_their_ids():
    users, items = np.ones((2, 1), np.float32), np.array([[1], [2], [2], [2], [0]], np.float32)
    user, item, _ = ratings.best_items(users, items, [None, np.array([1])], 2)
    assert list(zip(user.tolist(), item.tolist())) == [(0, 1), (0, 2), (1, 2), (1, 3)]


def test_best_items_of_long_lists_equal_all_scores_sorted():
    rng = np.random.default_rng(3)
    users, items = rng.normal(1, 1, (40, 4)).astype(np.float32), rng.normal(0, 1, (7000, 4)).astype(np.float32)
    rated = [None if k % 3 else rng.choice(7000, 3000, replace=False) for k in range(40)]
    user, item, _ = ratings.best_items(users, items, rated, 10)
    for k in range(40):
        scores = users[k].astype(float) @ items.T.astype(float)
        scores[rated[k] if rated[k] is not None else []] = -np.inf
        assert item[user == k].tolist() == np.argsort(-scores)[:10].tolist()


def test_recommending_is_dealt_over_as_many_tasks_as_asked(spark, small_dir):
    given = read_table(spark, small_dir, "ratings")
    model = ratings.fit_factors(ratings.observations(given))
    found = ratings._best_of_block(model.userFactors, given.select("user_id", "item_id"), model.itemFactors, 3, tasks=7)
    assert found.select(F.spark_partition_id()).distinct().count() == 7


def test_pairs_of_factor_blocks_grow_no_faster_than_observations():
    assert ratings.factor_blocks(2_000_000) ** 2 <= 200
    assert ratings.factor_blocks(200_000_000) ** 2 <= 20_000
