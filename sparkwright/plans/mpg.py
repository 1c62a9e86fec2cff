"""Fuel economy jobs: parsing with a fixed horsepower fill, least squares, hold-out R² and profiles."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.functions.numeric import is_decimal, parse_decimal
from sparkwright.functions.text import field, with_fields
from sparkwright.operators.metrics import r2_score
from sparkwright.operators.models import assemble, cached
from sparkwright.operators.profile import correlate_with, describe_columns
from sparkwright.sources.ingest import accepted, land
from sparkwright.session import run_path
from sparkwright.sources.tables import read_table

HEADER_MARKER = "CYLINDERS"
MPG_FIELDS = ["mpg", "cylinders", "displacement", "horsepower", "weight", "acceleration", "modelyear", "name"]
NUMERIC = MPG_FIELDS[:-1]
REGRESSORS = ["acceleration", "displacement", "weight"]
HORSEPOWER_FILL = 80.0


def classify_mpg_lines(lines: DataFrame, horsepower_fill: float = HORSEPOWER_FILL) -> DataFrame:
    """Eight fields: seven numbers and a name. Horsepower that is ``?`` or unparsable
    takes the fixed ``horsepower_fill``; any other unparsable number quarantines the line."""
    parts = with_fields(lines.where(~F.col("line").contains(HEADER_MARKER)).select("line_id", "line"), "line", ",")
    cols, reason = [], F.when(F.size("f") != len(MPG_FIELDS), F.lit("field_count"))
    for i, name in enumerate(MPG_FIELDS):
        raw = field(F.col("f"), i)
        if name == "name":
            cols.append(raw.alias(name))
        elif name == "horsepower":
            cols.append(F.coalesce(parse_decimal(raw), F.lit(horsepower_fill)).alias(name))
        else:
            cols.append(parse_decimal(raw).alias(name))
            reason = reason.when(~is_decimal(raw), F.lit(f"not_numeric:{name}"))
    return parts.select("line_id", "line", *cols, reason.alias("reason"))


def mpg_rows(lines: DataFrame) -> DataFrame:
    return accepted(classify_mpg_lines(lines), ["line_id", *MPG_FIELDS])


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return mpg_rows(read_table(spark, data_dir, "mpg_lines"))


def mpg_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land cleaned rows and quarantine, then return the cleaned rows."""
    lines = read_table(spark, data_dir, "mpg_lines")
    landed = land(spark, lines, classify_mpg_lines(lines), MPG_FIELDS, run_path(spark, "mpg", "clean"))
    return landed.rows(spark)


def fit_mpg_regression(rows: DataFrame):
    """Ordinary least squares with intercept and no penalty, solved from the normal
    equations (one aggregation pass for the 4x4 Gram matrix, solved on the driver)."""
    framed = assemble(rows, REGRESSORS)
    model = LinearRegression(
        featuresCol="features", labelCol="mpg", solver="normal", regParam=0.0, elasticNetParam=0.0,
        fitIntercept=True, standardization=False,
    ).fit(framed)
    return model, framed


def mpg_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients, intercept and the in-sample R² of mpg on acceleration, displacement and weight."""
    rows = _rows(spark, data_dir)
    with cached(rows):
        model, framed = fit_mpg_regression(rows)
        r2 = r2_score(model.transform(framed), "mpg").collect()[0]["r2"]
    terms = [("intercept", float(model.intercept))]
    terms += [(name, float(v)) for name, v in zip(REGRESSORS, model.coefficients.toArray())]
    terms.append(("r2", None if r2 is None else float(r2)))
    return spark.createDataFrame(terms, "term string, value double")


def mpg_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on rows with ``line_id % 10 != 9``, R² on the others."""
    rows = _rows(spark, data_dir)
    train = rows.where(F.col("line_id") % 10 != 9)
    test = rows.where(F.col("line_id") % 10 == 9)
    with cached(train):
        model, _ = fit_mpg_regression(train)
        n_train = train.count()
    scored = model.transform(assemble(test, REGRESSORS))
    return r2_score(scored, "mpg").select(
        F.lit(n_train).cast("bigint").alias("n_train"), F.col("n").cast("bigint").alias("n_test"), "r2"
    )


def mpg_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe_columns(_rows(spark, data_dir), NUMERIC)


def mpg_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlate_with(_rows(spark, data_dir), "mpg", NUMERIC)


def mpg_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted mpg and residual for every held-out row (``line_id % 10 == 9``) of the
    regression fitted on the other rows."""
    rows = _rows(spark, data_dir)
    train = rows.where(F.col("line_id") % 10 != 9)
    with cached(train):
        model, _ = fit_mpg_regression(train)
    scored = model.transform(assemble(rows.where(F.col("line_id") % 10 == 9), REGRESSORS))
    return scored.select("line_id", "mpg", "prediction", (F.col("mpg") - F.col("prediction")).alias("residual"))
