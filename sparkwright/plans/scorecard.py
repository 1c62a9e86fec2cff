"""A points card for default risk that can be applied by hand.

Each feature's values are cut into at most ten ranges. A range's points follow from how much rarer defaults
are in it than elsewhere, weighted by a logistic regression over all features, so that features telling the
same story don't count twice. Points add up to a total; more mean less risk.
"""

from __future__ import annotations

import math
import posixpath
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Matrices
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.operators.drift import quantile_cuts
from sparkwright.operators.metrics import ordered_share
from sparkwright.operators.models import assemble, cached, drop_null_features
from sparkwright.plans.credit import LABEL, MODEL_FEATURES, assign_split, credit_features_from_rows, credit_rows, decode_codes
from sparkwright.plans.outputs import write_summary, write_table
from sparkwright.session import run_path
from sparkwright.sources.tables import read_table

#: Points that double the odds of paying back.
DOUBLING = 20


@dataclass(frozen=True)
class Ranges:
    """A feature's cuts and one value for each range: up to the first cut, between cuts, above the last."""

    cuts: list[float]
    values: list[float]

    def of(self, feature: str) -> Column:
        found = F.lit(self.values[-1])
        for cut, value in reversed(list(zip(self.cuts, self.values))):
            found = F.when(F.col(feature) <= cut, F.lit(value)).otherwise(found)
        return found


def evidence(train: DataFrame, path: str) -> dict[str, Ranges]:
    """For each feature, the logarithm of how much likelier a range is among paying customers than among defaulting ones."""
    long = train.select(LABEL, F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in MODEL_FEATURES])))
    cuts = {c: sorted(set(found)) for c, found in quantile_cuts(long.select("column_name", "value"), path).items()}
    place = {c: Ranges(cuts.get(c, []), list(range(len(cuts.get(c, [])) + 1))).of(c).alias(c) for c in MODEL_FEATURES}
    placed = train.select(LABEL, F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), place[c].cast("int").alias("range")) for c in MODEL_FEATURES])))
    counts = {(r.feature, r.range): r for r in placed.groupBy("feature", "range").agg(F.count_if(F.col(LABEL) == 1).alias("bad"), F.count_if(F.col(LABEL) != 1).alias("good")).collect()}
    out = {}
    for c in MODEL_FEATURES:
        found = [counts.get((c, i)) for i in range(len(cuts.get(c, [])) + 1)]
        bad, good = [r.bad + 0.5 if r else 0.5 for r in found], [r.good + 0.5 if r else 0.5 for r in found]
        out[c] = Ranges(cuts.get(c, []), [math.log(g / sum(good)) - math.log(b / sum(bad)) for g, b in zip(good, bad)])
    return out


def fit_card(train: DataFrame, path: str) -> dict[str, Ranges]:
    """Whole points per feature and range, learned from ``train``; all 0 where it has no two outcomes to tell apart."""
    found = evidence(train, path)
    weighed = assemble(train.select(LABEL, *[found[c].of(c).alias(c) for c in MODEL_FEATURES]), MODEL_FEATURES)
    weights = [0.0] * len(MODEL_FEATURES)
    with cached(weighed):
        if weighed.select(LABEL).distinct().count() > 1:
            # a range with fewer defaults may never cost points
            bound = Matrices.dense(1, len(MODEL_FEATURES), [0.0] * len(MODEL_FEATURES))
            model = LogisticRegression(labelCol=LABEL, family="binomial", regParam=0.001, upperBoundsOnCoefficients=bound).fit(weighed)
            weights = [-float(w) for w in model.coefficients]
    scale = DOUBLING / math.log(2)
    return {c: Ranges(found[c].cuts, [round(w * scale * v) for v in found[c].values]) for c, w in zip(MODEL_FEATURES, weights)}


def card_table(spark: SparkSession, card: dict[str, Ranges]) -> DataFrame:
    """The card to print: ``feature, above, up_to, points``; an open end is null."""
    rows = [(c, low, high, points) for c, r in card.items() for low, high, points in zip([None, *r.cuts], [*r.cuts, None], r.values)]
    return spark.createDataFrame(rows, "feature string, above double, up_to double, points int")


def default_chances(train: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with ``p_default``: the share of defaults in ``train`` at their ``total``, smoothed so that it never rises with it."""
    shares = train.groupBy("total").agg(F.avg(F.col(LABEL)).alias("share"), F.count(F.lit(1)).cast("double").alias("n")).select(F.col("total").cast("double").alias("at"), "share", "n")
    with cached(shares):
        if shares.isEmpty():
            return rows.withColumn("p_default", F.lit(0.0))
        model = IsotonicRegression(isotonic=False, featuresCol="at", labelCol="share", weightCol="n", predictionCol="p_default").fit(shares)
    return model.transform(rows.withColumn("at", F.col("total").cast("double"))).drop("at")


def score_customers(decoded: DataFrame, path: str) -> DataFrame:
    """Points per feature, total and chance of default of every row; the card and the scores are written below ``path``.

    Only rows on the train side shape the card and the chances. Rows with a null feature are left out.
    """
    spark, out = decoded.sparkSession, lambda name: posixpath.join(path, name)
    usable = drop_null_features(assign_split(decoded), MODEL_FEATURES).select("line_id", "custid", "part", LABEL, *MODEL_FEATURES)
    rows = spark.read.parquet(write_table(usable, out("rows")))
    card = fit_card(rows.where("part = 'train'"), out("order"))
    write_table(card_table(spark, card).coalesce(1), out("card"))
    points = [card[c].of(c).cast("int").alias(f"{c}_points") for c in MODEL_FEATURES]
    counted = rows.select("line_id", "custid", "part", LABEL, *points)
    counted = counted.withColumn("total", sum((F.col(f"{c}_points") for c in MODEL_FEATURES), F.lit(0)))
    return spark.read.parquet(write_table(default_chances(counted.where("part = 'train'"), counted), out("scores")))


def credit_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """All usable customer rows scored by a points card; the share of rightly ordered test pairs is recorded."""
    path = run_path(spark, "credit", "scorecard")
    scores = score_customers(decode_codes(spark, credit_features_from_rows(credit_rows(read_table(spark, data_dir, "card_lines")))), path)
    test = scores.where("part = 'test'").withColumn("risk", -F.col("total"))
    write_summary(spark, "credit_scorecard", {"ordered_share": ordered_share(test, LABEL, "risk", posixpath.join(path, "test_order")), "n_test": test.count()})
    return scores
