"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and works on what the stage before it kept. ``run``
writes every stage's rows as Parquet in the cluster's shared folder and reads them back, so a lost
executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm.decontamination import find_benchmark_passages
from sparkwright.llm.language import identify_language, learn_languages
from sparkwright.llm.near_duplicates import near_duplicates
from sparkwright.llm.packing import pack_documents
from sparkwright.llm.queries import SEQUENCE_BYTES, contamination, packing_input
from sparkwright.llm.repeats import remove_repeated_passages
from sparkwright.llm.tables import written
from sparkwright.sources.tables import table_path


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """The columns ``used``, and all others as one struct that no operator's result can replace."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(F.lit(True).alias("__row"), *others).alias("__others"))


def put_back(rows: DataFrame, docs: DataFrame, *used: str) -> DataFrame:
    """The columns of ``docs`` again, those ``used`` as they are now."""
    return rows.select(*[F.col(c) if c in used else F.col("__others").getField(c).alias(c) for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter or text; fill in the language where none is given.

    If no text has a language to learn from, the others stay without one. Other columns and repeated
    ids stay as they are.
    """
    model, lettered = learn_languages(docs), docs.where(F.col("text").rlike(r"\p{L}"))
    if model is None:
        return lettered
    found = identify_language(set_aside(lettered, "text", "lang"), model)
    return put_back(found.withColumn("lang", F.coalesce("lang", "lang_pred")), docs, "text", "lang")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document of smallest id of every near-duplicate class.

    Texts without words have no near duplicates. Ids must be unique: rows of an id that goes all go.
    """
    others = near_duplicates(docs).where("doc_id <> class_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; documents with nothing left go.

    Only whole characters are cut. Null texts become empty; rows of equal id never cut each other.
    """
    cut = remove_repeated_passages(set_aside(docs, "doc_id", "text"), ["__others"], whole_characters=True)
    cut = cut.where("n_removed = 0 or n_removed < n_bytes").withColumn("text", F.col("kept").cast("string")).withColumn("n_chars", F.length("text").cast("bigint"))
    return put_back(cut, docs, "doc_id", "text", "n_chars")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more; texts without words stay."""
    found = find_benchmark_passages(set_aside(docs, "text"), spark.read.parquet(table_path(data_dir, "benchmark")))
    return put_back(contamination(found).where("not contaminated"), docs, "text")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the remaining documents in training sequences; an empty text takes its separator's place alone."""
    return pack_documents(packing_input(docs), SEQUENCE_BYTES)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``: the sequences, one row per placed piece of a document."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name)
    return docs
