"""URL filtering: host and path rules, and boosted trees on lexical features for the rest."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwright.llm.tables import text_sample, written

FEATURES = ["url_length", "host_length", "depth", "digit_ratio", "entropy", "n_parameters", "host_labels", "suffix_length", "suffix_pages", "suffix_blocked", "hyphens", "path_length"]


def url_parts(pages: DataFrame) -> DataFrame:
    """``pages`` with ``host`` (A-Z lower-cased) and ``path`` of ``url``, empty for no ``://``."""
    rest = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return pages.withColumns({"host": F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), "path": path})


def matching_rule(rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits ``host`` and ``path``, and its verdict; null where none does.

    A rule such as ``example.com/en/`` fits its host and all subdomains, for paths that start with
    its own path.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, judged in sorted(rules.items(), key=lambda x: (len(x[0]), x[0])):
        host, slash, path = text.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, judged).otherwise(verdict)
    return rule, verdict


def suffix_statistics(judged: DataFrame) -> DataFrame:
    """For every last label of a ``host``: its pages, those with a ``verdict``, and the blocked ones of these."""
    blocked = (F.col("verdict") == "block").cast("double")
    suffix = F.substring_index("host", ".", -1).alias("__suffix")
    return judged.groupBy(suffix).agg(F.count("*").cast("double").alias("suffix_pages"), F.count(blocked).alias("__judged"), F.coalesce(F.sum(blocked), F.lit(0.0)).alias("__blocked"))


def lexical_features(pages: DataFrame, suffixes: DataFrame, own_label: str | None = None) -> DataFrame:
    """``pages`` with the numbers that the trees look at; a null url counts as empty.

    ``suffixes`` are the ``suffix_statistics`` of all pages. Rows to learn from name the column of their own
    label, which is then left out of their suffix's smoothed share of blocked urls.
    """
    own, known = (F.col(own_label), 1) if own_label else (F.lit(0.0), 0)
    blocked = (F.greatest(F.col("__blocked") - own, F.lit(0.0)) + 1) / (F.col("__judged") - known + 2)
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    letters = F.filter(F.split(url, ""), lambda c: c != "")
    times = lambda c: F.length(url) - F.length(F.replace(url, c, F.lit("")))
    bits = F.aggregate(F.array_distinct(letters), F.lit(0.0), lambda total, c: total + times(c) / F.length(c) * F.log2(times(c) / F.length(c)))
    count = lambda pattern: F.regexp_count(url, F.lit(pattern)).cast("double")
    return pages.withColumns({
        "url_length": F.length(url).cast("double"),
        "host_length": F.length("host").cast("double"),
        "depth": F.regexp_count("path", F.lit("/[^/]")).cast("double"),
        "digit_ratio": count("[0-9]") / size,
        "entropy": F.log2(size) - bits / size,
        "n_parameters": count("[?&][^=&#]+="),
        "host_labels": F.size(F.split("host", r"\.")).cast("double"),
        "suffix_length": F.length(F.substring_index("host", ".", -1)).cast("double"),
        "hyphens": count("-"),
        "path_length": F.length("path").cast("double"),
        "__suffix": F.substring_index("host", ".", -1),
    }).join(suffixes, "__suffix", "left").withColumn("suffix_blocked", blocked).drop("__suffix", "__judged", "__blocked")


def learn_urls(labelled: DataFrame, suffixes: DataFrame, max_rows: int = 20_000, trees: int = 10, depth: int = 4) -> PipelineModel | None:
    """Boosted trees learnt from ``url`` and ``blocked`` (1.0 or 0.0) of at most ``max_rows`` distinct urls.

    Above that number an even sample by a hash of the url is used. None without both labels.
    """
    counts = labelled.agg(F.min("blocked"), F.max("blocked")).first()
    if counts[0] == counts[1]:
        return None
    sample = text_sample(labelled.where("blocked is not null").withColumnRenamed("url", "text"), "blocked", max_rows).withColumnRenamed("text", "url")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    rows = assembler.transform(lexical_features(url_parts(sample), suffixes, "blocked")).select("features", "blocked")
    return PipelineModel([assembler, GBTClassifier(labelCol="blocked", maxIter=trees, maxDepth=depth, seed=1).fit(rows)])


def filter_urls(pages: DataFrame, rules: dict[str, str], **learning) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and the trees' ``block_score``.

    The longest fitting rule decides. The urls it decides also train the trees, which judge all
    others: blocked from a probability of 0.5 on. If the rules never both allow and block, other
    urls are allowed. Columns of ``pages`` with the name of one of these are replaced; all others stay.
    """
    rule, verdict = matching_rule(rules)
    new = ["host", "path", "rule", "verdict"]
    others = [c for c in pages.columns if c not in ("url", "block_score", *new)]
    judged = url_parts(pages.select("url", F.struct(F.lit(True).alias("__row"), *[F.col(f"`{c}`") for c in others]).alias("__page"))).withColumns({"rule": rule, "verdict": verdict})
    labelled = judged.where("rule is not null").select("url", (F.col("verdict") == "block").cast("double").alias("blocked"))
    suffixes = written(suffix_statistics(judged), "suffixes")
    model = learn_urls(labelled, suffixes, **learning)
    if model is None:
        scored = judged.withColumn("block_score", F.lit(0.0))
    else:
        scored = model.transform(lexical_features(judged, suffixes)).withColumn("block_score", vector_to_array("probability")[1])
    guessed = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    carried = [F.col("__page").getField(c).alias(c) if c in others else F.col(c) for c in pages.columns if c not in ("block_score", *new)]
    return scored.withColumn("verdict", F.coalesce("verdict", guessed)).select(*carried, *new, "block_score")
