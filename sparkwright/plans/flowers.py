"""Flower measurement jobs: typed ingest, line relabelling, means, per-species statistics and a tree.

The export's header uses dotted names (``Sepal.Length``); typed columns drop the dots
and lower-case them. Measures without a decimal point (``5``) are numbers too.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.functions.numeric import is_decimal, parse_decimal
from sparkwright.functions.text import field, split_fields, with_fields
from sparkwright.operators.metrics import accuracy, confusion_counts
from sparkwright.operators.models import SEED, cached, drop_null_features
from sparkwright.plans.outputs import write_summary, write_table
from sparkwright.session import run_path
from sparkwright.sources.ingest import accepted, land
from sparkwright.sources.tables import header_line, read_table

DEFAULT_HEADER = "Sepal.Length,Sepal.Width,Petal.Length,Petal.Width,Species"
HEADER_MARKER = "Sepal"


def column_names(header: str) -> list[str]:
    return [h.strip().replace(".", "").lower() for h in header.split(",")]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flower_lines")


def classify_flower_lines(lines: DataFrame, header: str) -> DataFrame:
    names = column_names(header)
    parts = with_fields(lines.where(F.col("line") != F.lit(header)).select("line_id", "line"), "line", ",")
    cols = [parse_decimal(field(F.col("f"), i)).alias(n) for i, n in enumerate(names[:-1])]
    cols.append(field(F.col("f"), len(names) - 1).alias(names[-1]))
    reason = F.when(F.size("f") != len(names), F.lit("field_count"))
    return parts.select("line_id", "line", *cols, reason.alias("reason"))


def flower_rows(lines: DataFrame) -> DataFrame:
    header = header_line(lines, DEFAULT_HEADER)
    return accepted(classify_flower_lines(lines, header), ["line_id", *column_names(header)])


def flower_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _lines(spark, data_dir)
    header = header_line(lines, DEFAULT_HEADER)
    landed = land(spark, lines, classify_flower_lines(lines, header), column_names(header),
                  run_path(spark, "flowers", "ingest"))
    return landed.rows(spark)


def round_and_label(lines: DataFrame) -> DataFrame:
    """Header lines pass through; data lines get whole-number measures (half to even) and an
    upper-case species; lines that are not five fields with four numbers are left out."""
    parts = with_fields(lines.select("line_id", "line"), "line", ",")
    measures = [field(F.col("f"), i) for i in range(4)]
    numeric = F.size("f") == 5
    for m in measures:
        numeric = numeric & is_decimal(m)
    rounded = [F.bround(parse_decimal(m)).cast("bigint").cast("string") for m in measures]
    relabelled = F.concat_ws(",", *rounded, F.upper(field(F.col("f"), 4)))
    is_header = F.col("line").contains(HEADER_MARKER)
    return parts.where(is_header | numeric).select(
        "line_id", F.when(is_header, F.col("line")).otherwise(relabelled).alias("line")
    )


def flower_round_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return round_and_label(_lines(spark, data_dir))


def _sepal_values(lines: DataFrame) -> DataFrame:
    header = header_line(lines, DEFAULT_HEADER)
    value = F.coalesce(parse_decimal(field(split_fields("line", ","), 0)), F.lit(0.0))
    return lines.where(F.col("line") != F.lit(header)).select(value.alias("v"))


def flower_mean_sepal_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the first field over data lines, unparsable values counting as 0."""
    values = _sepal_values(_lines(spark, data_dir))
    return values.agg(F.count(F.lit(1)).alias("n"), F.try_divide(F.sum("v"), F.count(F.lit(1))).alias("mean_sepal_length"))


def flower_count_above_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines strictly above the overall mean. The mean is a scalar subquery over the same
    values, so the plan stays lazy and distributed: no join and no driver round trip."""
    values = _sepal_values(_lines(spark, data_dir))
    mean = values.agg(F.try_divide(F.sum("v"), F.count(F.lit(1)))).scalar()
    with_mean = values.withColumn("mean_sepal_length", mean)
    return with_mean.agg(
        F.first("mean_sepal_length").alias("mean_sepal_length"),
        F.count_if(F.col("v") > F.col("mean_sepal_length")).alias("n_above"),
    )


def flower_petal_width_by_species(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = flower_rows(_lines(spark, data_dir))
    return rows.groupBy("species").agg(F.count("petalwidth").alias("n"), F.avg("petalwidth").alias("mean_petal_width"))


def flower_max_sepal_by_species(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = flower_rows(_lines(spark, data_dir))
    return rows.groupBy("species").agg(F.max("sepallength").alias("max_sepal_length"))


MEASURES = ["sepallength", "sepalwidth", "petallength", "petalwidth"]


def species_tree(spark: SparkSession, rows: DataFrame, max_depth: int = 2) -> DataFrame:
    """Depth-limited Gini tree on the four measures; train is ``line_id % 10 < 7``.

    The label index (most frequent species first, ties by name) is fitted on train rows;
    scoring maps the predicted index back to a species name, so test rows with a species
    unseen in training are still scored.
    """
    usable = drop_null_features(rows, MEASURES).where(F.col("species").isNotNull())
    train = usable.where(F.col("line_id") % 10 < 7)
    test = usable.where(F.col("line_id") % 10 >= 7)
    assembler = VectorAssembler(inputCols=MEASURES, outputCol="features")
    with cached(train):
        indexer = StringIndexer(inputCol="species", outputCol="label", stringOrderType="frequencyDesc").fit(train)
        tree = DecisionTreeClassifier(labelCol="label", featuresCol="features", impurity="gini",
                                      maxDepth=max_depth, seed=SEED).fit(assembler.transform(indexer.transform(train)))
    to_name = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)
    model = PipelineModel(stages=[assembler, tree, to_name])
    scored = model.transform(test).select("line_id", "species", "predicted")
    path = write_table(scored, run_path(spark, "flowers", "species_tree_scores"))
    scored = spark.read.parquet(path)
    acc = accuracy(scored, "species", "predicted").collect()[0]
    write_summary(spark, "flower_species_tree", {
        "accuracy": acc["accuracy"], "n_test": acc["n"], "num_nodes": tree.numNodes, "depth": tree.depth,
    })
    confusion_counts(scored, "species", "predicted").write.mode("overwrite").parquet(
        run_path(spark, "flowers", "species_tree_confusion"))
    return scored


def flower_species_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    return species_tree(spark, flower_rows(_lines(spark, data_dir)))


def flower_species_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows per actual and predicted species of the depth-two tree."""
    scored = flower_species_tree(spark, data_dir)
    return confusion_counts(scored, "species", "predicted")
