"""Structured Streaming jobs over the social feed.

Sources and sinks
-----------------
The feed is read with a declared schema from a folder of Parquet files (new files are
new data). Every query keeps a checkpoint, so a stopped job resumes where it left off.

* Landing uses the file sink, which commits each micro-batch's files atomically in its
  metadata log: after any number of stops and restarts every input row is present
  exactly as often as it was delivered.
* Counts and samples per arrival window are reduced within each micro-batch and written to
  ``<log>/batch_id=<n>`` through ``foreachBatch``; reading combines the batches. This keeps no
  state and needs no watermark, so a copy redelivered days later still counts. A replayed
  batch overwrites its own folder, which makes the sink idempotent.
* Sessions and hashtags are facts about distinct posts at any age, so their logs keep a few columns of
  each post; copies are dropped and posts counted when the log is read.
* Event-time counts must drop copies across batches, which takes state. They run in *update*
  mode with a six-hour watermark; the log holds each batch's changed windows and ``latest``
  reads the newest. Rows that come later still are counted and reported.

Windows are tumbling or sliding windows of ``arrived_at`` aligned to the epoch (the
three-second arrival batches) or of ``posted_at`` for event-time counts.
"""

from __future__ import annotations

import hashlib
import posixpath
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sparkwright.plans.outputs import write_summary
from sparkwright.session import output_path

FEED_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("posted_at", T.TimestampType()),
    T.StructField("handle", T.StringType()),
    T.StructField("text", T.StringType()),
])
FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]

BATCH_WIDTH = "3 seconds"
SLIDING_WIDTH = "6 seconds"
EVENT_WINDOW = "1 minute"
# Posts may arrive up to six hours after they were written; none of them may be dropped.
POSTING_LATENESS = "6 hours"
SAMPLE_SIZE = 5
SESSION_GAP = 30 * 60  # seconds
TAG = r"#([\p{L}\p{Nd}_]+)"
TOP_TAGS = 10


# ---------------------------------------------------------------------------
# Source and sinks
# ---------------------------------------------------------------------------

def read_feed_stream(
    spark: SparkSession, source: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The feed as a stream of the Parquet files at ``source``, a folder or a path pattern.

    ``file_glob`` limits the file names. ``max_files_per_trigger`` keeps the state of event-time
    counts small while catching up; it is only safe when files are read in order of arrival,
    since the watermark then moves with the files.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def feed_table(data_dir: str) -> str:
    """Pattern for the feed table below ``data_dir``: it fits one file as well as a folder of part
    files, which a stream would otherwise not both accept."""
    return posixpath.join(data_dir, "feed_lines.parque[t]")


def read_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP text source, each stamped with its arrival time as ``arrived_at``.

    For feeds that arrive over a socket instead of as files; the windowed jobs below work
    on its ``arrived_at`` like on the file feed. The socket source cannot replay after a
    restart, so landing through ``land_stream`` is what makes such a feed durable.
    """
    raw = spark.readStream.format("socket").option("host", host).option("port", port).option(
        "includeTimestamp", True
    ).load()
    return raw.select(F.col("value").alias("text"), F.col("timestamp").alias("arrived_at"))


def land_stream(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the stream to a Parquet folder through the exactly-once file sink."""
    writer = stream.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    writer = writer.outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=BATCH_WIDTH)
    return writer.start()


def upsert_log_writer(path: str):
    """``foreachBatch`` function writing a micro-batch's rows to ``<path>/batch_id=<n>``.
    Overwriting the batch's own folder makes a replay of the same batch harmless."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(posixpath.join(path, f"batch_id={batch_id}"))

    return write


def run_update_query(
    aggregated: DataFrame, log_path: str, checkpoint: str, name: str | None = None, available_now: bool = True
) -> StreamingQuery:
    writer = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert_log_writer(log_path))
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=BATCH_WIDTH)
    return writer.start()


def run_partial_query(
    stream: DataFrame, reduce: Callable[[DataFrame], DataFrame], log_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Write what ``reduce`` makes of each micro-batch to the log, without any state."""
    write = upsert_log_writer(log_path)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda batch, n: write(reduce(batch), n))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=BATCH_WIDTH)
    return writer.start()


def latest(spark: SparkSession, log_path: str, keys: Sequence[str], schema: T.StructType) -> DataFrame:
    """Latest version of each key in an update log (rows of the highest ``batch_id``)."""
    log = spark.read.schema(T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])).parquet(log_path)
    values = [c for c in schema.fieldNames() if c not in keys]
    newest = F.max_by(F.struct(*[F.col(c) for c in values]), F.col("batch_id")).alias("v")
    grouped = log.groupBy(*keys).agg(newest) if keys else log.agg(newest)
    return grouped.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def summed(log: DataFrame) -> DataFrame:
    """Counts of all micro-batches added up."""
    return log.groupBy(*[c for c in log.columns if c != "n"]).agg(F.sum("n").alias("n"))


# ---------------------------------------------------------------------------
# Reductions of feed rows
# ---------------------------------------------------------------------------

def word_counts(rows: DataFrame) -> DataFrame:
    """Occurrences per (3 s arrival window, word); words split at single spaces, empty ones
    included, null text giving none."""
    words = rows.select("arrived_at", F.explode(F.split("text", " ", -1)).alias("word"))
    counts = words.groupBy(F.window("arrived_at", BATCH_WIDTH), "word").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.col("window.start").alias("window_start"), "word", "n")


def line_counts(rows: DataFrame) -> DataFrame:
    counts = rows.groupBy(F.window("arrived_at", BATCH_WIDTH)).agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.col("window.start").alias("window_start"), "n")


def sliding_counts(rows: DataFrame) -> DataFrame:
    counts = rows.groupBy(F.window("arrived_at", SLIDING_WIDTH, BATCH_WIDTH)).agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "n")


def running_total(stream: DataFrame) -> DataFrame:
    """Rows since the stream started; the single count lives in checkpointed state."""
    return stream.groupBy().agg(F.count(F.lit(1)).alias("total"))


def event_time_counts(stream: DataFrame) -> DataFrame:
    """Distinct lines per minute of posting time. Copies are dropped by ``line_id`` within
    the six-hour watermark, which also keeps windows open for late posts."""
    posted = stream.where(F.col("posted_at").isNotNull()).withWatermark("posted_at", POSTING_LATENESS)
    unique = posted.dropDuplicatesWithinWatermark(["line_id"])
    counts = unique.groupBy(F.window("posted_at", EVENT_WINDOW)).agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.col("window.start").alias("window_start"), "n")


def dropped_as_late(query: StreamingQuery) -> int:
    """Rows that the last micro-batches dropped for being behind the watermark."""
    return sum(op["numRowsDroppedByWatermark"] for p in query.recentProgress for op in p["stateOperators"])


def first_per_window(rows: DataFrame) -> DataFrame:
    """The five rows of smallest ``line_id`` of each window, copies as separate rows, with ``pos``.

    Tasks keep five rows per window before the shuffle, so a busy window costs no more than others.
    """
    order = F.row_number().over(Window.partitionBy("window_start").orderBy("line_id"))
    return rows.withColumn("pos", order).where(F.col("pos") <= SAMPLE_SIZE).select("window_start", "pos", "line_id", "text")


def batch_sample(rows: DataFrame) -> DataFrame:
    """First five rows by ``line_id`` of each 3 s arrival window."""
    return first_per_window(rows.select(F.window("arrived_at", BATCH_WIDTH).start.alias("window_start"), "line_id", "text"))


def posting_times(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("posted_at").isNotNull()).select("line_id", "handle", "posted_at").dropDuplicates(["line_id"])


def sessions(posts: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """``handle, session_start, session_end, n``: posts of a handle less than ``gap`` seconds apart, in order of posting.

    Posts in one slot of ``gap`` seconds always share a session, so slots are counted first. Only slots
    are then put in order per handle: a busy handle costs no more than one that posts now and then.
    """
    slots = posts.dropDuplicates(["line_id"]).groupBy("handle", F.floor(F.unix_seconds("posted_at") / gap).alias("slot")).agg(
        F.min("posted_at").alias("first"), F.max("posted_at").alias("last"), F.count(F.lit(1)).alias("n")
    )
    ordered = Window.partitionBy("handle").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(ordered))
    begun = slots.withColumn("begins", F.coalesce((pause >= gap * 1_000_000).cast("int"), F.lit(1))).withColumn("session", F.sum("begins").over(ordered))
    joined = begun.groupBy("handle", "session").agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("n").alias("n"))
    return joined.select("handle", "session_start", "session_end", "n")


def post_tags(rows: DataFrame) -> DataFrame:
    """The hour and the different hashtags, lower-cased, of each post that has any."""
    tags = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(TAG), F.lit(1)), F.lower))
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("posted_at") / 3600) * 3600)  # in UTC whatever the session's zone
    posts = rows.where(F.col("posted_at").isNotNull()).select("line_id", hour.alias("hour_start"), tags.alias("tags"))
    return posts.where(F.size("tags") > 0).dropDuplicates(["line_id"])


def trending_tags(posts: DataFrame, top: int = TOP_TAGS) -> DataFrame:
    """The ``top`` tags of each hour by number of posts, with that number in the hour before."""
    used = posts.dropDuplicates(["line_id"]).select("hour_start", F.explode("tags").alias("tag"))
    counts = used.groupBy("hour_start", "tag").agg(F.count(F.lit(1)).alias("n"))
    place = F.row_number().over(Window.partitionBy("hour_start").orderBy(F.desc("n"), "tag"))
    best = counts.withColumn("pos", place).where(F.col("pos") <= top)
    before = counts.select((F.col("hour_start") + F.expr("interval 1 hour")).alias("hour_start"), "tag", F.col("n").alias("n_before"))
    return best.join(before, ["hour_start", "tag"], "left").select("hour_start", "pos", "tag", "n", F.coalesce("n_before", F.lit(0).cast("bigint")).alias("n_before"))


# ---------------------------------------------------------------------------
# Jobs: run a stream over the feed in a data folder until it is caught up
# ---------------------------------------------------------------------------

# Bumped whenever a job's plan changes: a checkpoint must only ever be resumed by the plan that
# wrote it.
PLAN_VERSION = "v3"


def _job_dir(spark: SparkSession, name: str, source_dir: str) -> str:
    """Per-job, per-source, per-plan folder: a checkpoint only ever sees the source and the
    query plan it started with."""
    tag = hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return output_path(spark, "feed_stream", PLAN_VERSION, name, tag)


def _paths(spark: SparkSession, name: str, data_dir: str) -> tuple[str, str]:
    base = _job_dir(spark, name, data_dir)
    return posixpath.join(base, "log"), posixpath.join(base, "checkpoint")


def _partial_log(spark: SparkSession, data_dir: str, name: str, reduce: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Catch up with the feed and return the reduced rows of all micro-batches."""
    log, checkpoint = _paths(spark, name, data_dir)
    run_partial_query(read_feed_stream(spark, feed_table(data_dir)), reduce, log, checkpoint).awaitTermination()
    return spark.read.parquet(log).drop("batch_id")


def feed_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the feed into a Parquet table, resuming from the checkpoint after a stop."""
    path, checkpoint = _paths(spark, "landed", data_dir)
    land_stream(read_feed_stream(spark, feed_table(data_dir)), path, checkpoint).awaitTermination()
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def feed_batch_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return summed(_partial_log(spark, data_dir, "word_count", word_counts))


def feed_batch_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return summed(_partial_log(spark, data_dir, "line_count", line_counts))


def feed_sliding_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return summed(_partial_log(spark, data_dir, "sliding_count", sliding_counts))


def feed_batch_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_per_window(_partial_log(spark, data_dir, "batch_sample", batch_sample))


def feed_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    log, checkpoint = _paths(spark, "running_total", data_dir)
    run_update_query(running_total(read_feed_stream(spark, feed_table(data_dir))), log, checkpoint).awaitTermination()
    return latest(spark, log, [], T.StructType([T.StructField("total", T.LongType())]))


def feed_event_time_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lines per minute of posting; how many rows came too late is recorded as a summary."""
    log, checkpoint = _paths(spark, "event_time_counts", data_dir)
    query = run_update_query(event_time_counts(read_feed_stream(spark, feed_table(data_dir))), log, checkpoint)
    query.awaitTermination()
    write_summary(spark, "feed_event_time_counts", {"dropped_as_late": dropped_as_late(query)})
    schema = T.StructType([T.StructField("window_start", T.TimestampType()), T.StructField("n", T.LongType())])
    return latest(spark, log, ["window_start"], schema)


def feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each author's posts grouped into sessions of activity; a late post may extend or join sessions."""
    return sessions(_partial_log(spark, data_dir, "posting_times", posting_times))


def feed_trending_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most used hashtags of every hour; late posts count in the hour they were written."""
    return trending_tags(_partial_log(spark, data_dir, "post_tags", post_tags))
