"""Bank marketing campaign jobs: quoted semicolon export to typed rows, encoding, profiles,
principal components, a PCA + random forest response model and a job-label index."""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, IndexToString, PCA, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.functions.numeric import is_decimal, parse_decimal
from sparkwright.functions.text import field, strip_quotes, with_fields
from sparkwright.operators.metrics import accuracy, confusion_counts
from sparkwright.operators.models import SEED, assemble, cached
from sparkwright.operators.profile import correlate_with, describe_columns
from sparkwright.operators.ranking import ranked
from sparkwright.operators.segments import better_groups, trait_groups
from sparkwright.plans.outputs import write_summary, write_table
from sparkwright.session import run_path
from sparkwright.sources.ingest import accepted, land
from sparkwright.sources.tables import read_table

# The export's header line, dropped wherever it occurs.
BANK_HEADER = (
    '"age";"job";"marital";"education";"default";"balance";"housing";"loan";"contact";'
    '"day";"month";"duration";"campaign";"pdays";"previous";"poutcome";"y"'
)
# Output names and types of the 17 fields, in file order ("default" and "y" renamed).
BANK_FIELDS = [
    ("age", "double"), ("job", "string"), ("marital", "string"), ("education", "string"),
    ("has_default", "string"), ("balance", "double"), ("housing", "string"), ("loan", "string"),
    ("contact", "string"), ("day", "int"), ("month", "string"), ("duration", "double"),
    ("campaign", "int"), ("pdays", "int"), ("previous", "int"), ("poutcome", "string"), ("outcome", "string"),
]
BANK_COLUMNS = ["line_id", *[n for n, _ in BANK_FIELDS]]

ENCODED = [
    "age", "balance", "default_flag", "loan_flag", "single", "married", "divorced",
    "primary_ed", "secondary_ed", "tertiary_ed", "outcome_flag",
]
# Model inputs in the order the projection uses them.
PCA_FEATURES = [
    "age", "balance", "default_flag", "divorced", "loan_flag",
    "married", "primary_ed", "secondary_ed", "single", "tertiary_ed",
]
N_COMPONENTS = 3
#: What is known of a prospect before the call; how long the call takes is not.
BEFORE_CALL = [n for n, _ in BANK_FIELDS if n not in ("duration", "outcome")]
HASHED_FEATURES = 1 << 12
#: What a target group may be described by.
TRAITS = ["job", "marital", "education", "has_default", "housing", "loan", "contact", "month", "poutcome"]


def classify_bank_lines(lines: DataFrame) -> DataFrame:
    """Quotes removed, split on ``;``; valid lines have 17 fields and numeric
    age, balance, day, duration, campaign, pdays and previous. Text is trimmed."""
    parts = with_fields(lines.where(F.col("line") != F.lit(BANK_HEADER)).select("line_id", "line"), strip_quotes("line"), ";")
    cols, reason = [], F.when(F.size("f") != len(BANK_FIELDS), F.lit("field_count"))
    for i, (name, kind) in enumerate(BANK_FIELDS):
        raw = F.trim(field(F.col("f"), i))
        if kind == "string":
            cols.append(raw.alias(name))
        else:
            reason = reason.when(~is_decimal(raw), F.lit(f"not_numeric:{name}"))
            value = parse_decimal(raw)
            cols.append((value if kind == "double" else value.try_cast(kind)).alias(name))
    return parts.select("line_id", "line", *cols, reason.alias("reason"))


def bank_rows(lines: DataFrame) -> DataFrame:
    return accepted(classify_bank_lines(lines), BANK_COLUMNS)


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return bank_rows(read_table(spark, data_dir, "bank_lines"))


def bank_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "bank_lines")
    landed = land(spark, lines, classify_bank_lines(lines), BANK_COLUMNS[1:], run_path(spark, "bank", "ingest"))
    return landed.rows(spark)


def encode_prospects(rows: DataFrame) -> DataFrame:
    """Flags are 0.0 for exactly ``no`` and 1.0 otherwise; marital and education
    indicators are 1.0 on an exact, case-sensitive match."""
    def flag(c):
        return F.when(F.col(c) == "no", F.lit(0.0)).otherwise(F.lit(1.0))

    def ind(c, v):
        return F.when(F.col(c) == v, F.lit(1.0)).otherwise(F.lit(0.0))

    return rows.select(
        "line_id",
        "age",
        "balance",
        flag("has_default").alias("default_flag"),
        flag("loan").alias("loan_flag"),
        ind("marital", "single").alias("single"),
        ind("marital", "married").alias("married"),
        ind("marital", "divorced").alias("divorced"),
        ind("education", "primary").alias("primary_ed"),
        ind("education", "secondary").alias("secondary_ed"),
        ind("education", "tertiary").alias("tertiary_ed"),
        flag("outcome").alias("outcome_flag"),
    )


def _encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return encode_prospects(_rows(spark, data_dir))


def bank_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    return _encoded(spark, data_dir)


def bank_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe_columns(_encoded(spark, data_dir), ENCODED)


def bank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlate_with(_encoded(spark, data_dir), "outcome_flag", ENCODED)


def oriented_components(pc: np.ndarray) -> np.ndarray:
    """Sign each component (column) so that its entry of largest magnitude is positive."""
    out = pc.copy()
    for j in range(out.shape[1]):
        if out[np.argmax(np.abs(out[:, j])), j] < 0:
            out[:, j] = -out[:, j]
    return out


def project(df: DataFrame, features: list[str], components: np.ndarray, prefix: str = "pc") -> DataFrame:
    """Add ``pc1..pck`` = dot products of the raw feature values with each component,
    as plain column arithmetic (no vectors, no Python in the tasks)."""
    cols = {}
    for j in range(components.shape[1]):
        expr = None
        for i, c in enumerate(features):
            term = F.col(c) * F.lit(float(components[i, j]))
            expr = term if expr is None else expr + term
        cols[f"{prefix}{j + 1}"] = expr
    return df.withColumns(cols)


def fit_components(encoded: DataFrame, k: int = N_COMPONENTS):
    """Top-k eigenvectors of the sample covariance (Spark ``PCA``), oriented, with variance shares."""
    framed = assemble(encoded, PCA_FEATURES)
    model = PCA(k=k, inputCol="features", outputCol="pca").fit(framed)
    return oriented_components(model.pc.toArray()), model.explainedVariance.toArray()


def bank_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw prospect features projected on the first three principal components;
    each component's share of total variance is recorded."""
    encoded = _encoded(spark, data_dir)
    with cached(encoded):
        components, shares = fit_components(encoded)
    write_summary(spark, "bank_pca", {f"variance_share_pc{j + 1}": float(s) for j, s in enumerate(shares)})
    return project(encoded, PCA_FEATURES, components).select("line_id", "pc1", "pc2", "pc3")


def bank_pca_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projection, label index and a 20-tree forest fitted as one pipeline on train rows
    (``line_id % 10 < 7``) and applied to the rest; accuracy and confusion counts are saved."""
    encoded = _encoded(spark, data_dir)
    train = encoded.where(F.col("line_id") % 10 < 7)
    test = encoded.where(F.col("line_id") % 10 >= 7)
    indexer = StringIndexer(inputCol="outcome_flag", outputCol="label", stringOrderType="frequencyDesc")
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=PCA_FEATURES, outputCol="features"),
        PCA(k=N_COMPONENTS, inputCol="features", outputCol="pca"),
        indexer,
        RandomForestClassifier(labelCol="label", featuresCol="pca", numTrees=20, maxDepth=5, seed=SEED),
    ])
    with cached(train):
        model = pipeline.fit(train)
    labels = model.stages[2].labels
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=labels)
    scored = to_label.transform(model.transform(test)).select(
        "line_id", "outcome_flag", F.col("predicted_label").cast("double").alias("prediction")
    )
    path = write_table(scored, run_path(spark, "bank", "pca_forest_scores"))
    scored = spark.read.parquet(path)
    acc = accuracy(scored, "outcome_flag").collect()[0]
    write_summary(spark, "bank_pca_forest", {"accuracy": acc["accuracy"], "n_test": acc["n"]})
    confusion_counts(scored, "outcome_flag").write.mode("overwrite").parquet(
        run_path(spark, "bank", "pca_forest_confusion"))
    return scored


def bank_job_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job labels indexed most frequent first, ties by text.

    Only the grouped counts (one row per distinct job) are ranked, all on the executors.
    """
    counts = _rows(spark, data_dir).where(F.col("job").isNotNull()).groupBy("job").agg(F.count(F.lit(1)).alias("n"))
    rank = F.row_number().over(Window.orderBy(F.col("n").desc(), "job"))
    return counts.select("job", "n", (rank - 1).cast("double").alias("job_index"))


def response_chances(rows: DataFrame) -> DataFrame:
    """``line_id, outcome_flag, p_response``: each half of the rows is scored by a model of the other half.

    Halves are even and odd ``line_id``. The model is a logistic regression on the fields known before the
    call; text fields count as categories, numbers also by steps. If the other half is empty, the chance is 0.
    """
    steps = {f"{c}_step": F.floor(F.signum(c) * F.log2(F.abs(F.col(c)) + 1) * 2).cast("string") for c, t in BANK_FIELDS if c in BEFORE_CALL and t != "string"}
    flagged = rows.withColumn("outcome_flag", F.when(F.col("outcome") == "no", 0.0).otherwise(1.0)).withColumns(steps)
    framed = FeatureHasher(inputCols=[*BEFORE_CALL, *steps], outputCol="features", numFeatures=HASHED_FEATURES).transform(flagged)
    framed = framed.select("line_id", "outcome_flag", "features", F.pmod("line_id", F.lit(2)).alias("half"))
    parts = []
    with cached(framed):
        for half in (0, 1):
            train, scored = framed.where(F.col("half") != half), framed.where(F.col("half") == half)
            chance = F.lit(0.0)
            if not train.isEmpty():
                scored = LogisticRegression(labelCol="outcome_flag", regParam=0.01, family="binomial").fit(train).transform(scored)
                chance = F.get(vector_to_array("probability"), 1)
            parts.append(scored.select("line_id", "outcome_flag", chance.alias("p_response")))
        path = write_table(parts[0].unionByName(parts[1]), run_path(rows.sparkSession, "bank", "response_chances"))
    return rows.sparkSession.read.parquet(path)


def call_order(chances: DataFrame, path: str) -> DataFrame:
    """``chances`` with ``tenth``: 1 for the tenth of all rows with the highest ``p_response``, to 10; ties by ``line_id``."""
    placed = ranked(chances, [F.desc("p_response"), F.asc("line_id")], path, "place")
    tenth = F.ceil(10 * F.col("place") / F.lit(max(chances.count(), 1)))
    return placed.select(*chances.columns, tenth.cast("int").alias("tenth"))


def bank_call_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """All prospects by their chance to respond; rows and responders per tenth are written as a report."""
    listed = call_order(response_chances(_rows(spark, data_dir)), run_path(spark, "bank", "call_order"))
    report = listed.groupBy("tenth").agg(F.count(F.lit(1)).alias("n"), F.sum("outcome_flag").cast("bigint").alias("responders"))
    write_table(report, run_path(spark, "bank", "call_list_tenths"))
    return listed


def bank_target_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of prospects with up to three common traits that respond better than every broader group.

    The groups' counts are written once, since sizes and comparisons both read them.
    """
    groups = trait_groups(_rows(spark, data_dir), TRAITS, ~F.col("outcome").eqNullSafe("no"))
    groups = spark.read.parquet(write_table(groups, run_path(spark, "bank", "trait_groups")))
    rate = (F.col("positives") / F.col("n")).alias("rate")
    return better_groups(groups).select(F.concat_ws(";", "traits").alias("traits"), "n", F.col("positives").alias("responders"), rate)
