"""Car catalogue jobs: ingest with quarantine, line rewrites, text export, counts and clustering.

The catalogue is a CSV export whose header repeats wherever exports were appended.
The header is the first line in file order; its names (lower-cased, hyphens to
underscores) become the column names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.functions.numeric import parse_decimal, parse_whole
from sparkwright.functions.text import count_fields, field, split_fields, with_fields
from sparkwright.operators.models import assemble, cached, kmeans_until_stable
from sparkwright.operators.profile import standardize
from sparkwright.plans.outputs import write_table
from sparkwright.session import run_path
from sparkwright.sources.ingest import Landed, accepted, land, rejected
from sparkwright.sources.tables import header_line, read_table

DEFAULT_HEADER = "MAKE,FUELTYPE,ASPIRE,DOORS,BODY,DRIVE,CYLINDERS,HP,RPM,MPG-CITY,MPG-HWY,PRICE"
NUMERIC_COLUMNS = {"hp", "rpm", "mpg_city", "mpg_hwy", "price"}
CLUSTER_FEATURES = ["doors", "body", "hp", "rpm", "mpg_city"]


def column_names(header: str) -> list[str]:
    """Header names lower-cased with hyphens as underscores."""
    return [h.strip().lower().replace("-", "_") for h in header.split(",")]


def catalogue_header(lines: DataFrame) -> str:
    return header_line(lines, DEFAULT_HEADER)


def without_headers(lines: DataFrame, header: str) -> DataFrame:
    return lines.where(F.col("line") != F.lit(header))


def classify_car_lines(lines: DataFrame, header: str) -> DataFrame:
    """Typed columns named from ``header`` plus a ``reason`` for lines without exactly that many fields."""
    names = column_names(header)
    parts = with_fields(without_headers(lines, header).select("line_id", "line"), "line", ",")
    cols = []
    for i, name in enumerate(names):
        raw = field(F.col("f"), i)
        cols.append((parse_whole(raw) if name in NUMERIC_COLUMNS else raw).alias(name))
    reason = F.when(F.size("f") != len(names), F.lit("field_count"))
    return parts.select("line_id", "line", *cols, reason.alias("reason"))


def car_rows(lines: DataFrame, header: str | None = None) -> DataFrame:
    header = header or catalogue_header(lines)
    return accepted(classify_car_lines(lines, header), ["line_id", *column_names(header)])


def land_car_rows(spark: SparkSession, lines: DataFrame, path: str) -> Landed:
    header = catalogue_header(lines)
    return land(spark, lines, classify_car_lines(lines, header), column_names(header), path)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "car_lines")


def car_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land typed rows and quarantine, then return the typed rows."""
    landed = land_car_rows(spark, _lines(spark, data_dir), run_path(spark, "cars", "ingest"))
    return landed.rows(spark)


def car_quarantine_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue lines (other than headers) without the header's number of fields, with the reason."""
    lines = _lines(spark, data_dir)
    return rejected(classify_car_lines(lines, catalogue_header(lines)))


def cleanse_lines(lines: DataFrame, header: str) -> DataFrame:
    """Doors ``two`` to ``2`` and anything else to ``4``; drive upper-cased; other fields kept."""
    n = len(column_names(header))
    parts = without_headers(lines, header).select("line_id", split_fields("line", ",").alias("f"))
    parts = parts.where(F.size("f") == n)
    fields = [field(F.col("f"), i) for i in range(n)]
    fields[3] = F.when(fields[3] == "two", F.lit("2")).otherwise(F.lit("4"))
    fields[5] = F.upper(fields[5])
    return parts.select("line_id", F.concat_ws(",", *fields).alias("line"))


def car_cleanse(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _lines(spark, data_dir)
    return cleanse_lines(lines, catalogue_header(lines))


def tab_lines(lines: DataFrame) -> DataFrame:
    return lines.select("line_id", F.replace(F.col("line"), F.lit(","), F.lit("\t")).alias("line_tab"))


def export_tab_text(lines: DataFrame, path: str) -> str:
    """Write every line with commas turned into tabs as a plain-text folder."""
    tab_lines(lines).select("line_tab").write.mode("overwrite").text(path)
    return path


def car_tab_export(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _lines(spark, data_dir)
    export_tab_text(lines, run_path(spark, "cars", "tab_export"))
    return tab_lines(lines)


def car_make_mentions(spark: SparkSession, data_dir: str, s: str = "korvan") -> DataFrame:
    """Lines containing ``s`` (case-sensitive) and the comma-separated fields they hold."""
    hits = _lines(spark, data_dir).where(F.col("line").contains(s))
    return hits.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.coalesce(F.sum(count_fields("line")), F.lit(0)).cast("bigint").alias("n_fields"),
    )


def shortest_line(lines: DataFrame) -> DataFrame:
    """The line with the fewest characters; ties go to the smallest text. A single
    ``min`` over ``(length, line)`` structs, merged from per-task partial minima."""
    best = lines.agg(F.min(F.struct(F.length("line").alias("n_chars"), F.col("line").alias("line"))).alias("m"))
    return best.where(F.col("m").isNotNull()).select("m.line", F.col("m.n_chars").cast("int").alias("n_chars"))


def car_shortest_line(spark: SparkSession, data_dir: str) -> DataFrame:
    return shortest_line(_lines(spark, data_dir))


def car_mean_city_mpg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of field 10 over data lines, where missing or unparsable values count as 0."""
    lines = _lines(spark, data_dir)
    data = without_headers(lines, catalogue_header(lines))
    value = F.coalesce(parse_decimal(field(split_fields("line", ","), 9)), F.lit(0.0))
    return data.agg(F.count(F.lit(1)).alias("n"), F.try_divide(F.sum(value), F.count(F.lit(1))).alias("mean_mpg_city"))


def car_mean_hp_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = car_rows(_lines(spark, data_dir))
    return rows.groupBy("make").agg(F.count("hp").alias("n_hp"), F.avg(F.col("hp").cast("double")).alias("mean_hp"))


def car_body_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sedan and hatchback line counts in one pass."""
    line = F.col("line")
    return _lines(spark, data_dir).agg(
        F.count_if(line.contains("sedan")).alias("n_sedan"),
        F.count_if(line.contains("hatchback")).alias("n_hatchback"),
    )


def car_make_body_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return car_rows(_lines(spark, data_dir)).select("make", "body").distinct()


def cars_over_hp(spark: SparkSession, rows: DataFrame, threshold: int = 200, view: str = "cars") -> DataFrame:
    """Cars with horsepower strictly above ``threshold``, queried through the named view ``view``."""
    rows.createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT line_id, make, hp FROM {view} WHERE hp > :threshold", args={"threshold": threshold}
    )


def car_hp_over(spark: SparkSession, data_dir: str, threshold: int = 200) -> DataFrame:
    return cars_over_hp(spark, car_rows(_lines(spark, data_dir)), threshold)


def encode_cars(rows: DataFrame) -> DataFrame:
    """Doors (two 1.0, else 2.0), body (sedan 1.0, else 2.0), hp, rpm and city mpg as doubles."""
    usable = rows.where(F.col("hp").isNotNull() & F.col("rpm").isNotNull() & F.col("mpg_city").isNotNull())
    return usable.select(
        "line_id",
        F.when(F.col("doors") == "two", F.lit(1.0)).otherwise(F.lit(2.0)).alias("doors"),
        F.when(F.col("body") == "sedan", F.lit(1.0)).otherwise(F.lit(2.0)).alias("body"),
        F.col("hp").cast("double").alias("hp"),
        F.col("rpm").cast("double").alias("rpm"),
        F.col("mpg_city").cast("double").alias("mpg_city"),
    )


def car_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    return encode_cars(car_rows(_lines(spark, data_dir)))


def cluster_cars(spark: SparkSession, encoded: DataFrame, k: int = 3) -> DataFrame:
    """K-means on the standardised features (a zero deviation scales to 0); centres are saved."""
    zcols = [f"{c}_z" for c in CLUSTER_FEATURES]
    z = standardize(encoded, CLUSTER_FEATURES, zero_sd=0.0).select("line_id", *zcols)
    framed = assemble(z, zcols)
    with cached(framed):
        model = kmeans_until_stable(framed, "features", k)
        centres = [(i, *[float(v) for v in c]) for i, c in enumerate(model.clusterCenters())]
        spark.createDataFrame(centres, "cluster int, " + ", ".join(f"{c} double" for c in zcols)).write.mode(
            "overwrite"
        ).parquet(run_path(spark, "cars", "cluster_centres"))
        out = model.transform(framed).select("line_id", F.col("prediction").cast("int").alias("cluster"), *zcols)
        path = write_table(out, run_path(spark, "cars", "clusters"))
    return spark.read.parquet(path)


def car_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return cluster_cars(spark, car_encode(spark, data_dir))
