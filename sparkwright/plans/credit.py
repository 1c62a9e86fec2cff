"""Credit-card default study: raw export lines to typed rows, features, reports, models and segments.

The monthly exports arrive as CSV lines with a header per batch, junk marker lines,
quoted fields and malformed rows. The study:

1. parses every line into 25 typed fields or quarantines it with a reason,
2. derives eleven features per customer row (two rule sets: ``abs`` or ``clamped``),
3. decodes sex, education and marriage codes through three fixed code tables,
4. reports default rates per sex, per marriage and education, per payment delay,
5. profiles and correlates the features with the default flag,
6. trains and compares a decision tree, a random forest and naive Bayes on a stable
   hash split of the customer id, and tunes the tree depth by cross-validation,
7. segments customers by k-means on standardised demographics.

Everything up to the models is narrow projections (the three code tables are literal
maps looked up inside the projection), i.e. one scan of the raw lines with no join and
no shuffle; reports add one partial/final hash aggregate each.
"""

from __future__ import annotations

import hashlib
import posixpath
from collections.abc import Sequence

from pyspark.ml.classification import DecisionTreeClassifier, NaiveBayes, RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.functions.numeric import DECIMAL_CORE, is_decimal, round_to_multiple, row_mean
from sparkwright.functions.text import field, strip_quotes, with_fields
from sparkwright.operators.drift import population_shift
from sparkwright.operators.metrics import accuracy, accuracy_and_weighted_f1, confusion_counts, ordered_share
from sparkwright.operators.models import SEED, assemble, cached, drop_null_features, kmeans_until_stable
from sparkwright.operators.profile import correlate_with, describe_columns, standardize
from sparkwright.operators.rates import rate_by_group
from sparkwright.plans.outputs import write_summary, write_table
from sparkwright.session import output_path, run_path
from sparkwright.sources.ingest import Landed, accepted, land, rejected
from sparkwright.sources.tables import read_table
from sparkwright.sources.versions import current_version, publish_version

# The 25 fields of a card export line, in file order.
PAY_DELAYS = [f"pay_{i}" for i in range(1, 7)]
BILL_AMOUNTS = [f"bill_amt{i}" for i in range(1, 7)]
PAY_AMOUNTS = [f"pay_amt{i}" for i in range(1, 7)]
CARD_FIELDS = [
    "custid", "limit_bal", "sex", "education", "marriage", "age",
    *PAY_DELAYS, *BILL_AMOUNTS, *PAY_AMOUNTS, "defaulted",
]
CARD_TEXT_FIELDS = {"custid", "sex"}
CREDIT_ROW_COLUMNS = ["line_id", "batch_name", *CARD_FIELDS]

# Lines holding these words are headers or junk and are dropped outright.
HEADER_MARKER = "EDUCATION"
JUNK_MARKER = "aaaaaa"
VALID_SEX = ["1", "2", "M", "F"]
# A whole valid line without quotes: blanks may surround each field, and only the custid is free text.
_FIELD_PATTERNS = {"custid": "[^, ][^,]*+", "sex": f"(?:{'|'.join(VALID_SEX)}) *+"}
VALID_LINE_PATTERN = "^" + ",".join(" *+" + _FIELD_PATTERNS.get(name, f"(?:{DECIMAL_CORE}) *+") for name in CARD_FIELDS) + r"\z"

FEATURE_COLUMNS = [
    "line_id", "custid", "limit_bal", "sex", "education", "marriage", "age",
    "avg_pay_dur", "avg_bill_amt", "avg_pay_amt", "per_paid", "defaulted",
]
NUMERIC_FEATURES = [
    "limit_bal", "sex", "education", "marriage", "age",
    "avg_pay_dur", "avg_bill_amt", "avg_pay_amt", "per_paid", "defaulted",
]
# The nine model inputs; the label is ``defaulted``.
MODEL_FEATURES = [
    "age", "avg_bill_amt", "avg_pay_amt", "avg_pay_dur", "education",
    "limit_bal", "marriage", "per_paid", "sex",
]
LABEL = "defaulted"

# Code tables: sex, education and marriage codes and their names.
SEX_NAMES = [(1.0, "Male"), (2.0, "Female")]
EDUCATION_NAMES = [(1.0, "Graduate"), (2.0, "University"), (3.0, "High School"), (4.0, "Others")]
MARRIAGE_NAMES = [(1.0, "Single"), (2.0, "Married"), (3.0, "Others")]

TRAIN_SHARE_PERCENT = 70
TUNED_DEPTHS = [4, 5, 6]
SEGMENT_FEATURES = ["sex", "education", "marriage", "age"]


# ---------------------------------------------------------------------------
# Ingest
# ---------------------------------------------------------------------------

def is_dropped_line(line) -> F.Column:
    """Header and junk lines, which are neither rows nor rejects."""
    return line.contains(HEADER_MARKER) | line.contains(JUNK_MARKER)


def classify_card_lines(lines: DataFrame) -> DataFrame:
    """Parse card lines into typed fields plus a ``reason`` (null when valid).

    Header and junk lines are filtered out first (they are neither rows nor rejects).
    Quotes are removed, the line is split on commas; a valid line has exactly 25
    fields, a non-empty custid, a sex of 1, 2, M or F and decimal numbers elsewhere.
    One pattern tells valid lines; only the others are searched field by field for the reason.
    """
    kept = lines.where(~is_dropped_line(F.col("line")))
    parts = with_fields(kept.select("line_id", "batch_name", "line"), strip_quotes("line"), ",")
    # Arrays of all numbers, and of which fields are decimals, keep the generated code small enough to be compiled.
    parts = parts.select("*", F.explode(F.array(F.transform("f", lambda x: F.trim(x).try_cast("double")))).alias("numbers"))
    custid, sex = (F.trim(field(F.col("f"), CARD_FIELDS.index(name))) for name in ("custid", "sex"))
    texts = [CARD_FIELDS.index(name) for name in sorted(CARD_TEXT_FIELDS)]
    wrong = F.array_position(F.transform("f", lambda x, i: i.isin(texts) | is_decimal(x)), F.lit(False))
    reason = F.when(strip_quotes("line").rlike(VALID_LINE_PATTERN), F.lit(None).cast("string"))
    reason = reason.when(F.size("f") != len(CARD_FIELDS), F.lit("field_count"))
    reason = reason.when(custid == "", F.lit("empty_custid")).when(~sex.isin(VALID_SEX), F.lit("bad_sex"))
    reason = reason.otherwise(F.concat(F.lit("not_numeric:"), F.get(F.array(*map(F.lit, CARD_FIELDS)), (wrong - 1).cast("int"))))
    typed = [
        {"custid": custid, "sex": sex}[name].alias(name) if name in CARD_TEXT_FIELDS else F.get("numbers", F.lit(i)).alias(name)
        for i, name in enumerate(CARD_FIELDS)
    ]
    return parts.select("line_id", "batch_name", "line", *typed, reason.alias("reason"))


def credit_rows(lines: DataFrame) -> DataFrame:
    """Typed rows of the valid card lines (repeats kept)."""
    return accepted(classify_card_lines(lines), CREDIT_ROW_COLUMNS)


def credit_quarantine(lines: DataFrame) -> DataFrame:
    return rejected(classify_card_lines(lines))


def land_credit_rows(spark: SparkSession, lines: DataFrame, path: str) -> Landed:
    """Write typed rows and quarantine in one pass; counts of read/dropped/rejected/accepted."""
    return land(spark, lines, classify_card_lines(lines), CREDIT_ROW_COLUMNS, path)


# ---------------------------------------------------------------------------
# Features and decoding
# ---------------------------------------------------------------------------

def sex_code(sex):
    """1.0 for ``1`` or ``M``, 2.0 for ``2`` or ``F``."""
    return F.when(sex.isin("1", "M"), F.lit(1.0)).when(sex.isin("2", "F"), F.lit(2.0))


def credit_features_from_rows(rows: DataFrame, clamped: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Eleven features per ingested row, and the row's columns ``keep``.

    ``clamped=False`` (absolute-value rules): age to the nearest 10 and the mean
    absolute payment delay, both rounded half to even; ``avg_bill_amt`` is the absolute
    bill mean and ``per_paid`` the absolute percent-paid bucket.

    ``clamped=True``: negative delays count as 0, rounding is half away from zero, the
    bill mean and ``per_paid`` keep their sign.

    ``per_paid`` is the percentage of the signed bill mean (plus one) that was paid,
    in steps of 25, and null when that divisor is 0.
    """
    half_even = not clamped
    if clamped:
        delays = [F.greatest(F.col(c), F.lit(0.0)) for c in PAY_DELAYS]
    else:
        delays = [F.abs(F.col(c)) for c in PAY_DELAYS]
    bill_mean = row_mean(BILL_AMOUNTS)
    pay_mean = row_mean(PAY_AMOUNTS)
    percent = F.try_divide(pay_mean, F.when(bill_mean + 1 != 0, bill_mean + 1)) * 100.0
    per_paid = round_to_multiple(percent, 25, half_even=half_even)
    avg_pay_dur = round_to_multiple(row_mean(delays), 1, half_even=half_even)
    return rows.select(
        "line_id",
        "custid",
        "limit_bal",
        sex_code(F.col("sex")).alias("sex"),
        "education",
        "marriage",
        round_to_multiple(F.col("age"), 10, half_even=half_even).alias("age"),
        avg_pay_dur.alias("avg_pay_dur"),
        (bill_mean if clamped else F.abs(bill_mean)).alias("avg_bill_amt"),
        pay_mean.alias("avg_pay_amt"),
        (per_paid if clamped else F.abs(per_paid)).alias("per_paid"),
        "defaulted",
        *keep,
    )


def code_lookup(pairs: list[tuple[float, str]], code) -> F.Column:
    """Name of ``code`` in a literal code table, null when the code is not listed."""
    table = F.create_map(*[x for k, v in pairs for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(table, code)


def decode_codes(spark: SparkSession, features: DataFrame, keep_unlisted: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Attach ``sex_name``, ``ed_str`` and ``marr_desc``; rows with unlisted codes drop out
    (an inner join), or keep null names with ``keep_unlisted`` (a left join).

    The three code tables are literals of a few entries each, so the lookup is a map
    literal inside the projection: the same result as joining each table, with no join,
    no broadcast and no shuffle, whatever the number of feature rows.
    """
    names = features.withColumns({
        "sex_name": code_lookup(SEX_NAMES, F.col("sex")),
        "ed_str": code_lookup(EDUCATION_NAMES, F.col("education")),
        "marr_desc": code_lookup(MARRIAGE_NAMES, F.col("marriage")),
    })
    if not keep_unlisted:
        listed = F.col("sex_name").isNotNull() & F.col("ed_str").isNotNull() & F.col("marr_desc").isNotNull()
        names = names.where(listed)
    return names.select(*FEATURE_COLUMNS, "sex_name", "ed_str", "marr_desc", *keep)


def split_column(custid: str = "custid"):
    """Stable bucket 0..99: first 8 hex digits of MD5(custid) as an unsigned int, mod 100."""
    head = F.substring(F.md5(F.col(custid)), 1, 8)
    return (F.conv(head, 16, 10).cast("bigint") % 100).cast("int")


def assign_split(decoded: DataFrame) -> DataFrame:
    """Add ``bucket`` and ``part`` (train below 70, else test): all rows of a customer share a side,
    independent of row order and partitioning."""
    bucket = split_column()
    return decoded.withColumn("bucket", bucket).withColumn(
        "part", F.when(F.col("bucket") < TRAIN_SHARE_PERCENT, F.lit("train")).otherwise(F.lit("test"))
    )


# ---------------------------------------------------------------------------
# Models
# ---------------------------------------------------------------------------

def model_frame(decoded: DataFrame) -> DataFrame:
    """Split, drop rows with a null feature and assemble the nine-feature vector."""
    framed = drop_null_features(assign_split(decoded), MODEL_FEATURES)
    return assemble(framed, MODEL_FEATURES).select("line_id", "custid", LABEL, "part", "features")


def fit_tree(train: DataFrame, depth: int = 5):
    tree = DecisionTreeClassifier(
        labelCol=LABEL, featuresCol="features", impurity="gini", maxDepth=depth, maxBins=32, seed=SEED
    )
    return tree.fit(train)


def fit_forest(train: DataFrame):
    forest = RandomForestClassifier(
        labelCol=LABEL, featuresCol="features", numTrees=20, maxDepth=5, impurity="gini", seed=SEED
    )
    return forest.fit(train)


def fit_naive_bayes(train: DataFrame):
    return NaiveBayes(labelCol=LABEL, featuresCol="features", smoothing=1.0, modelType="multinomial").fit(train)


def score_predictions(model, test: DataFrame) -> DataFrame:
    """Test rows with their label and the model's predicted class."""
    return model.transform(test).select("line_id", LABEL, F.col("prediction").cast("double").alias("prediction"))


def score_forest(model, test: DataFrame) -> DataFrame:
    """Forest scores: ``p_default`` is the forest's class-1 probability and the
    prediction is 1.0 exactly when it exceeds one half."""
    scored = model.transform(test).withColumn("p_default", vector_to_array("probability").getItem(1))
    return scored.select(
        "line_id",
        LABEL,
        F.when(F.col("p_default") > 0.5, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
        "p_default",
    )


# ---------------------------------------------------------------------------
# Jobs over the raw lines: each takes (spark, data_dir)
# ---------------------------------------------------------------------------

def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_lines")


def _features(spark: SparkSession, data_dir: str, clamped: bool = False) -> DataFrame:
    return credit_features_from_rows(credit_rows(_lines(spark, data_dir)), clamped=clamped)


def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_codes(spark, _features(spark, data_dir))


def credit_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land typed rows and quarantine below the shared folder, then return the typed rows."""
    landed = land_credit_rows(spark, _lines(spark, data_dir), run_path(spark, "credit", "ingest"))
    write_summary(spark, "credit_ingest_counts", landed.counts)
    return landed.rows(spark).select(*CREDIT_ROW_COLUMNS)


def credit_quarantine_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card lines that are neither headers nor junk but fail parsing, with the reason."""
    return credit_quarantine(_lines(spark, data_dir))


def credit_ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines read, dropped (headers, junk), rejected and accepted: one aggregate over the
    parsed lines and one over the raw lines, each a single partial/final pass."""
    lines = _lines(spark, data_dir)
    classified = classify_card_lines(lines)
    outcome = F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    kept = classified.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("n"))
    raw = lines.agg(
        F.count(F.lit(1)).alias("read"), F.count_if(is_dropped_line(F.col("line"))).alias("dropped")
    ).select(F.inline(F.array(
        F.struct(F.lit("read").alias("outcome"), F.col("read").alias("n")),
        F.struct(F.lit("dropped").alias("outcome"), F.col("dropped").alias("n")),
    )))
    return kept.unionByName(raw)


def credit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir, clamped=False)


def credit_features_clamped(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir, clamped=True)


def credit_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    return _decoded(spark, data_dir)


def rates_by_sex(decoded: DataFrame) -> DataFrame:
    return rate_by_group(decoded, ["sex_name"], LABEL)


def rates_by_marriage_education(decoded: DataFrame) -> DataFrame:
    return rate_by_group(decoded, ["marr_desc", "ed_str"], LABEL, order=True)


def rates_by_pay_delay(decoded: DataFrame) -> DataFrame:
    key = F.col("avg_pay_dur").cast("bigint").alias("avg_pay_dur")
    return rate_by_group(decoded.select(key, LABEL), ["avg_pay_dur"], LABEL, order=True)


def default_rate_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates_by_sex(_decoded(spark, data_dir))


def default_rate_by_marriage_education(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates_by_marriage_education(_decoded(spark, data_dir))


def default_rate_by_pay_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates_by_pay_delay(_decoded(spark, data_dir))


def credit_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlate_with(_features(spark, data_dir), LABEL, NUMERIC_FEATURES)


def credit_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe_columns(_features(spark, data_dir), NUMERIC_FEATURES)


def credit_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return assign_split(_decoded(spark, data_dir)).select("line_id", "custid", "bucket", "part")


def fit_and_score(spark: SparkSession, decoded: DataFrame, fit, score, name: str, summary=None) -> DataFrame:
    """Fit on the train side and score the test side of one cached model frame.

    The frame (parsed, decoded, split and assembled rows) is cached once for the fit's
    passes and the scoring; the scores are written below the shared folder and read
    back, so the returned table no longer depends on the cache or the raw text.
    """
    framed = model_frame(decoded)
    with cached(framed):
        model = fit(framed.where(F.col("part") == "train"))
        path = write_table(score(model, framed.where(F.col("part") == "test")), run_path(spark, "credit", name))
    if summary:
        write_summary(spark, name, summary(model))
    return spark.read.parquet(path)


def tree_scores(spark: SparkSession, decoded: DataFrame, summary: bool = True) -> DataFrame:
    facts = (lambda m: {"num_nodes": m.numNodes, "depth": m.depth}) if summary else None
    return fit_and_score(spark, decoded, fit_tree, score_predictions, "tree_scores", facts)


def credit_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree on train rows, scores of test rows; records node count and depth."""
    return tree_scores(spark, _decoded(spark, data_dir))


def credit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_and_score(spark, _decoded(spark, data_dir), fit_forest, score_forest, "forest_scores")


def credit_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_and_score(spark, _decoded(spark, data_dir), fit_naive_bayes, score_predictions, "naive_bayes_scores")


def compare_classifiers(spark: SparkSession, decoded: DataFrame) -> DataFrame:
    """Test accuracy of tree, forest and naive Bayes fitted on one shared, cached split."""
    framed = model_frame(decoded)
    with cached(framed):
        train = framed.where(F.col("part") == "train")
        test = framed.where(F.col("part") == "test")
        tree = fit_tree(train)
        forest = fit_forest(train)
        bayes = fit_naive_bayes(train)
        results = []
        for name, scored in (
            ("tree", score_predictions(tree, test)),
            ("forest", score_forest(forest, test)),
            ("naive_bayes", score_predictions(bayes, test)),
        ):
            row = accuracy(scored, LABEL).collect()[0]
            results.append((name, float(row["accuracy"]) if row["accuracy"] is not None else None, int(row["n"])))
    return spark.createDataFrame(results, "model string, accuracy double, n_test bigint")


def credit_classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare_classifiers(spark, _decoded(spark, data_dir))


def fold_column(custid: str = "custid"):
    """Stable two-way fold from hex digits 9-16 of MD5(custid), independent of the split bucket."""
    return (F.conv(F.substring(F.md5(F.col(custid)), 9, 8), 16, 10).cast("bigint") % 2).cast("int")


def credit_tuned_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-fold cross-validation of tree depth 4, 5, 6 by weighted F1 on train rows,
    refit of the best depth on all train rows, then test accuracy and weighted F1."""
    framed = model_frame(_decoded(spark, data_dir)).withColumn("fold", fold_column())
    tree = DecisionTreeClassifier(labelCol=LABEL, featuresCol="features", impurity="gini", maxBins=32, seed=SEED)
    grid = ParamGridBuilder().addGrid(tree.maxDepth, TUNED_DEPTHS).build()
    evaluator = MulticlassClassificationEvaluator(labelCol=LABEL, predictionCol="prediction", metricName="f1")
    cv = CrossValidator(
        estimator=tree, estimatorParamMaps=grid, evaluator=evaluator, foldCol="fold", numFolds=2, parallelism=3
    )
    with cached(framed):
        cv_model = cv.fit(framed.where(F.col("part") == "train"))
        metrics = list(cv_model.avgMetrics)
        best = max(range(len(metrics)), key=lambda i: (metrics[i], -TUNED_DEPTHS[i]))
        scored = score_predictions(cv_model.bestModel, framed.where(F.col("part") == "test"))
        quality = accuracy_and_weighted_f1(scored, LABEL).collect()[0]
    row = (TUNED_DEPTHS[best], float(metrics[best]), quality["accuracy"], quality["weighted_f1"])
    return spark.createDataFrame([row], "best_depth int, cv_f1 double, test_accuracy double, test_f1 double")


def credit_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = tree_scores(spark, _decoded(spark, data_dir), summary=False)
    return confusion_counts(scored, LABEL).select(LABEL, "prediction", F.col("n").cast("bigint"))


def credit_weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    return accuracy_and_weighted_f1(credit_naive_bayes(spark, data_dir), LABEL)


def standardize_demographics(decoded: DataFrame) -> DataFrame:
    z = standardize(decoded, SEGMENT_FEATURES)
    return z.select("line_id", "custid", *[f"{c}_z" for c in SEGMENT_FEATURES])


def credit_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize_demographics(_decoded(spark, data_dir))


def segment_customers(spark: SparkSession, decoded: DataFrame, k: int = 4) -> DataFrame:
    """K-means segments on standardised demographics; the fitted centres are saved."""
    zcols = [f"{c}_z" for c in SEGMENT_FEATURES]
    z = drop_null_features(standardize_demographics(decoded), zcols)
    framed = assemble(z, zcols)
    with cached(framed):
        if framed.isEmpty():  # a constant column has no standard score, so no row can be placed
            return spark.createDataFrame([], "line_id bigint, custid string, segment int")
        model = kmeans_until_stable(framed, "features", k)
        centres = [(i, *[float(v) for v in c]) for i, c in enumerate(model.clusterCenters())]
        spark.createDataFrame(centres, "segment int, " + ", ".join(f"{c} double" for c in zcols)).write.mode(
            "overwrite"
        ).parquet(run_path(spark, "credit", "segment_centres"))
        out = model.transform(framed).select("line_id", "custid", F.col("prediction").cast("int").alias("segment"))
        path = write_table(out, run_path(spark, "credit", "segments"))
    return spark.read.parquet(path)


def credit_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_customers(spark, _decoded(spark, data_dir))


def card_first_lines(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` raw lines in file order (a distributed top-n on ``line_id``)."""
    return _lines(spark, data_dir).orderBy("line_id").limit(n).select("line_id", "batch_name", "line")


def run_credit_study(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """The whole study from raw lines; every output below ``out_dir`` is overwritten on rerun.

    Lineage is cut twice by writing tables: after ingest (typed rows) and after
    decoding, so reports, correlations, models and segments read compact Parquet
    rather than re-parsing the raw text for each of them.
    """
    def out(name: str) -> str:
        return posixpath.join(out_dir, name)

    landed = land_credit_rows(spark, lines, out("ingest"))
    spark.createDataFrame(list(landed.counts.items()), "outcome string, n bigint").write.mode("overwrite").parquet(
        out("ingest_counts")
    )
    features = credit_features_from_rows(landed.rows(spark))
    write_table(features, out("features"))
    features = spark.read.parquet(out("features"))
    write_table(decode_codes(spark, features), out("decoded"))
    decoded = spark.read.parquet(out("decoded"))

    write_table(rates_by_sex(decoded), out("default_rate_by_sex"))
    write_table(rates_by_marriage_education(decoded), out("default_rate_by_marriage_education"))
    write_table(rates_by_pay_delay(decoded), out("default_rate_by_pay_delay"))
    write_table(correlate_with(features, LABEL, NUMERIC_FEATURES), out("correlations"))
    write_table(compare_classifiers(spark, decoded), out("model_accuracy"))
    write_table(segment_customers(spark, decoded), out("segments"))
    return spark.read.parquet(out("default_rate_by_marriage_education")).orderBy("marr_desc", "ed_str")


def credit_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the study into the shared folder and return the marriage-by-education report."""
    return run_credit_study(spark, _lines(spark, data_dir), output_path(spark, "credit", "study"))


# ---------------------------------------------------------------------------
# The monthly cycle: current customers, drift, scores of the newest export
# ---------------------------------------------------------------------------

def newest_rows(rows: DataFrame) -> DataFrame:
    """Each customer's row from the newest export that names them; within an export the highest ``line_id``.

    One maximum per customer, so it doesn't matter in which order or how often rows come in.
    """
    ordered = ["batch_name", "line_id", *[c for c in rows.columns if c not in ("batch_name", "line_id", "custid")]]
    newest = rows.groupBy("custid").agg(F.max(F.struct(*ordered)).alias("row"))
    return newest.select("custid", "row.*").select("custid", *[c for c in rows.columns if c != "custid"])


def merge_customers(rows: DataFrame, path: str) -> DataFrame:
    """Merge ingested rows of any exports into the customer table kept at ``path`` and return the new version."""
    kept = current_version(rows.sparkSession, path)
    return publish_version(newest_rows(rows if kept is None else kept.unionByName(rows)), path)


def _kept_path(spark: SparkSession, name: str, data_dir: str) -> str:
    """A folder that stays the same from run to run, one for each source of exports."""
    return output_path(spark, "credit", name, hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12])


def credit_current_customers(spark: SparkSession, data_dir: str, exports: Sequence[str] | None = None) -> DataFrame:
    """Merge exports into the kept table of current customers and return it.

    ``exports`` names the files that have arrived since the last run, so only they are read; by default
    all are merged, which changes nothing for those merged before.
    """
    lines = _lines(spark, data_dir)
    if exports is not None:
        lines = lines.where(F.col("batch_name").isin(list(exports)))
    return merge_customers(credit_rows(lines), _kept_path(spark, "current_customers", data_dir))


def feature_drift(features: DataFrame, path: str) -> DataFrame:
    """Shift of every numeric feature per export against the first one (``features`` with ``batch_name``)."""
    return population_shift(features, "batch_name", NUMERIC_FEATURES, path)


def credit_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each credit feature has moved from the first export, per monthly export."""
    features = credit_features_from_rows(credit_rows(_lines(spark, data_dir)), keep=["batch_name"])
    path = run_path(spark, "credit", "drift_features")
    return feature_drift(spark.read.parquet(write_table(features, path)), run_path(spark, "credit", "drift_order"))


def score_newest_export(decoded: DataFrame, model_path: str, scores_path: str) -> DataFrame:
    """Default risk of the newest export's customers, learned from earlier exports.

    ``decoded`` has ``batch_name``; rows with a null feature are left out. A customer counts once, with the
    highest ``line_id``. Rows of scored customers never take part in learning, so nobody is scored by
    their own past. Without earlier rows the result is empty. The model and the scores are saved.
    """
    spark, usable = decoded.sparkSession, drop_null_features(decoded, MODEL_FEATURES).select("line_id", "custid", "batch_name", LABEL, *MODEL_FEATURES)
    newest = usable.agg(F.max("batch_name")).first()[0]
    current = newest_rows(usable.where(F.col("batch_name") == F.lit(newest)))
    earlier = usable.where(F.col("batch_name") < F.lit(newest)).join(current.select("custid"), "custid", "left_anti")
    train = assemble(earlier, MODEL_FEATURES).select(LABEL, "features")
    schema = f"line_id bigint, custid string, {LABEL} double, p_default double"
    with cached(train):
        if train.isEmpty():
            scored = spark.createDataFrame([], schema)
        else:
            model = fit_forest(train)
            model.write().overwrite().save(model_path)
            risk = F.get(vector_to_array("probability"), 1) if model.numClasses > 1 else F.lit(0.0)
            scored = model.transform(assemble(current, MODEL_FEATURES)).select("line_id", "custid", LABEL, risk.alias("p_default"))
        write_table(scored, scores_path)
    return spark.read.schema(schema).parquet(scores_path)


def credit_monthly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly cycle: customer table, drift, model and scores of the newest export.

    A rerun replaces ``drift``, ``model``, ``scores`` and ``quality`` below the run's folder and merges into the kept
    customer table. ``quality`` has the share of pairs of a defaulting and another customer that the scores order rightly.
    """
    out = lambda name: posixpath.join(_kept_path(spark, "monthly_run", data_dir), name)
    rows = spark.read.parquet(write_table(credit_rows(_lines(spark, data_dir)), out("rows")))  # the raw lines are parsed once
    merge_customers(rows, _kept_path(spark, "current_customers", data_dir))
    features = credit_features_from_rows(rows, keep=["batch_name"])
    write_table(feature_drift(features, run_path(spark, "credit", "drift_order")), out("drift"))
    scores = score_newest_export(decode_codes(spark, features, keep=["batch_name"]), out("model"), out("scores"))
    share = ordered_share(scores, LABEL, "p_default", run_path(spark, "credit", "score_order"))
    quality = spark.createDataFrame([(scores.count(), share)], "n_scored bigint, ordered_share double")
    write_table(quality.coalesce(1), out("quality"))
    return scores
