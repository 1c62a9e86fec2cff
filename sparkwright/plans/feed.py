"""Batch jobs over the social feed and the shared vocabulary of messages and posts.

The feed is delivered at least once: about 1% of rows arrive twice as exact copies
with the same ``line_id``. Jobs that count lines state whether copies count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.plans.sms import sms_rows
from sparkwright.sources.tables import read_table

FEED_COLUMNS = ["line_id", "arrived_at", "posted_at", "handle", "text"]


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines")


def dedupe_feed(feed: DataFrame) -> DataFrame:
    """One row per ``line_id``. Rows sharing a line id are exact copies, so removing
    duplicate rows is the same as keeping one row per id, and it runs as a hash aggregate
    on the row (no sort, no per-column ``first`` buffers)."""
    return feed.select(*FEED_COLUMNS).distinct()


def feed_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_feed(_feed(spark, data_dir))


def feed_lines_per_handle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lines per handle. The distinct (line id, handle) pairs shuffle on both
    columns, and the count then combines map-side, so the bot handle with a tenth of all
    rows never becomes one hot reducer."""
    lines = _feed(spark, data_dir).select("line_id", "handle").distinct()
    return lines.groupBy("handle").agg(F.count(F.lit(1)).alias("n"))


def feed_upper_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full Unicode upper-casing (``ß`` becomes ``SS``); null stays null."""
    return _feed(spark, data_dir).select("line_id", F.upper("text").alias("text_upper"))


def feed_line_count(spark: SparkSession, data_dir: str, s: str = "sequel") -> DataFrame:
    feed = _feed(spark, data_dir)
    return feed.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.coalesce(F.col("text").contains(s), F.lit(False))).alias("n_with_s"),
    )


def words(text_col) -> F.Column:
    """Words split at single spaces, case kept; empty strings are discarded."""
    return F.filter(F.split(text_col, " ", -1), lambda w: w != "")


def _vocabularies(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    sms = sms_rows(read_table(spark, data_dir, "sms_lines")).select(F.explode(words(F.col("message"))).alias("word"))
    feed = _feed(spark, data_dir).select(F.explode(words(F.col("text"))).alias("word"))
    return sms, feed


def vocabulary_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct words of either source (one hash aggregate over both)."""
    sms, feed = _vocabularies(spark, data_dir)
    return sms.unionByName(feed).distinct()


def vocabulary_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct words found in both sources.

    Each source is first reduced to its distinct words; a word counts when both have it. One
    shuffle of distinct words does it, and no common word gathers its occurrences in a task.
    """
    sms, feed = _vocabularies(spark, data_dir)
    both = sms.distinct().withColumn("source", F.lit(1)).unionByName(feed.distinct().withColumn("source", F.lit(2)))
    return both.groupBy("word").agg(F.count("*").alias("n")).where("n = 2").select("word")


LATE_AFTER_SECONDS = 600


def feed_late_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery lag per hour of arrival: distinct lines, those posted more than ten minutes
    before they arrived, and the largest lag in seconds. Rows without a posting time count
    as lines but never as late."""
    lines = _feed(spark, data_dir).select("line_id", "arrived_at", "posted_at").distinct()
    lag = F.unix_micros("arrived_at") - F.unix_micros("posted_at")
    hour = F.date_trunc("hour", "arrived_at").alias("arrival_hour")
    return lines.groupBy(hour).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(lag > LATE_AFTER_SECONDS * 1_000_000).alias("n_late"),
        (F.max(lag) / 1e6).alias("max_lag_seconds"),
    )
