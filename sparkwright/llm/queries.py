"""The text operators applied to whole tables below a data folder.

Every function takes ``(spark, data_dir)``, reads ``<data_dir>/<table>.parquet`` and returns one row
per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm import bpe, decontamination, language, line_quality, near_duplicates, packing, quality_rules, repeats, resampling, tokens, toxicity, urls
from sparkwright.llm.tables import fold, labelled_sample, written
from sparkwright.session import run_path
from sparkwright.sources.tables import table_path

URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
SEQUENCE_BYTES = 8192


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _labelled(spark: SparkSession, data_dir: str, label: str, most: int) -> DataFrame:
    """Texts with a label, without the fold that is held out."""
    labels = _table(spark, data_dir, "labels").where(fold("doc_id", 5) != 0)
    return labelled_sample(_table(spark, data_dir, "documents"), labels, label, most)


def toxicity_scores(spark: SparkSession, data_dir: str, max_rows: int = 10_000) -> DataFrame:
    """Probability that each document is toxic; a fifth of the labels is held out."""
    model = toxicity.learn_toxicity(_labelled(spark, data_dir, "toxic", max_rows), max_rows)
    scored = toxicity.score_toxicity(_table(spark, data_dir, "documents"), model, ["doc_id"])
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def line_quality_scores(spark: SparkSession, data_dir: str, max_rows: int = 4_000) -> DataFrame:
    """Share of good lines in each document; a fifth of the labels is held out."""
    field = line_quality.learn_line_quality(_labelled(spark, data_dir, "quality", max_rows), max_rows)
    scored = line_quality.score_line_quality(_table(spark, data_dir, "documents"), field, ["doc_id"])
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of each document."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents")).select("doc_id", "class_id")


def packing_input(docs: DataFrame, *more: str) -> DataFrame:
    """Documents as bytes with one separator, and exact copies as clusters; also the columns ``more``."""
    return docs.select(*more, "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("length"), "source", F.xxhash64("text").alias("cluster"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document lies in training sequences of 8,192 bytes, apart from its near copies.

    Texts without words have no near copies; of them, exact copies are kept apart.
    """
    docs = packing_input(_table(spark, data_dir, "documents"), "text")
    classes = near_duplicates.near_duplicates(docs, keep=["length", "source", "cluster"])
    near = F.when(F.col("text_key").isNotNull(), F.col("class_id").cast("bigint"))
    clustered = classes.select("doc_id", "length", "source", F.coalesce(near, "cluster").alias("cluster"))
    return packing.pack_documents(written(clustered, "clusters"), SEQUENCE_BYTES)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages that an earlier one holds."""
    cut = repeats.remove_repeated_passages(_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document; a quarter of the labels is held out."""
    docs = _table(spark, data_dir, "documents")
    model = language.learn_languages(docs.where(fold("doc_id", 4) != 2))
    found = language.identify_language(docs, model, ["doc_id"])
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which benchmark items each document holds, and whether they are a twentieth of it."""
    found = decontamination.find_benchmark_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), ["doc_id"])
    return contamination(found).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated"
    )


def contamination(found: DataFrame) -> DataFrame:
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, x: n + x.stop - x.start)
    return found.withColumn("n_hit", hit).withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol, repetition and compression measures of each document, and the verdict."""
    judged = quality_rules.quality_rules(_table(spark, data_dir, "documents"), ["doc_id"])
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, "ratio", "least_chunk_ratio", "greatest_chunk_ratio")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, and by which rule."""
    judged = urls.filter_urls(_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "block_score")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, length and checksum of each document's token ids, read back from the written table."""
    path = run_path(spark, "llm", "tokens")
    tokens.write_tokens(_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path)
    return tokens.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and checksum of each document's token ids, and the checksum of the text they decode to."""
    words = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    decoded = bpe.decode_ids(bpe.encode_texts(_table(spark, data_dir, "documents"), words, ["doc_id"]), words)
    return decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twentieth of the documents drawn to resemble the benchmark, with the scores of all."""
    return resampling.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
