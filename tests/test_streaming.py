"""Feed streams: landing survives stops and restarts; windowed counts equal the batch answer."""

from __future__ import annotations

import datetime
import functools
import os
import shutil
import tempfile
import time

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from sparkwright.streaming import feed as stream_jobs
from tests.conftest import data_root

START = datetime.datetime(2026, 3, 2, 8)


def _split_feed(tmp: str, parts: int = 4) -> str:
    """Cut the feed table into several files so a replay takes several micro-batches."""
    table = pq.read_table(os.path.join(data_root(), "sf0.01", "feed_lines.parquet"))
    src = os.path.join(tmp, "source")
    os.makedirs(src)
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(src, f"feed_lines_{i}.parquet"))
    return src


def _wait_for_batches(query, n):
    deadline = time.time() + 120
    while query.isActive and time.time() < deadline:
        progress = query.recentProgress
        if len([p for p in progress if p.get("numInputRows", 0) > 0]) >= n:
            break
        time.sleep(0.2)
    query.stop()


def test_landing_survives_restart(spark):
    tmp = tempfile.mkdtemp(prefix="feed-land-")
    src = _split_feed(tmp)
    out, ck = os.path.join(tmp, "table"), os.path.join(tmp, "checkpoint")
    first = stream_jobs.land_stream(
        stream_jobs.read_feed_stream(spark, src, "feed_lines_*.parquet", max_files_per_trigger=1), out, ck,
        available_now=False,
    )
    _wait_for_batches(first, 1)
    for _ in range(2):
        again = stream_jobs.land_stream(
            stream_jobs.read_feed_stream(spark, src, "feed_lines_*.parquet", max_files_per_trigger=1), out, ck
        )
        again.awaitTermination()
    landed = spark.read.parquet(out)
    source = spark.read.parquet(src)
    assert landed.count() == source.count()
    assert landed.exceptAll(source).count() == 0 and source.exceptAll(landed).count() == 0


def test_running_total_continues_after_restart(spark):
    tmp = tempfile.mkdtemp(prefix="feed-total-")
    src = _split_feed(tmp)
    log, ck = os.path.join(tmp, "log"), os.path.join(tmp, "checkpoint")

    def start(available_now):
        s = stream_jobs.read_feed_stream(spark, src, "feed_lines_*.parquet", max_files_per_trigger=1)
        return stream_jobs.run_update_query(stream_jobs.running_total(s), log, ck, available_now=available_now)

    _wait_for_batches(start(False), 1)
    start(True).awaitTermination()
    start(True).awaitTermination()
    total = stream_jobs.latest(spark, log, [], stream_jobs.T.StructType([stream_jobs.T.StructField("total", stream_jobs.T.LongType())]))
    assert total.collect()[0]["total"] == spark.read.parquet(src).count()


def _feed_of_three_files(spark, folder: str) -> str:
    """Feed rows made up for the test; the last file redelivers rows that arrived hours before."""
    import datetime as dt

    t0 = dt.datetime(2026, 3, 2)
    row = lambda i, hours: (i, t0 + dt.timedelta(hours=hours, seconds=i), t0 + dt.timedelta(hours=hours), "a", f"word {i % 3}")
    files = [[row(i, 0) for i in range(20)], [row(i, 5) for i in range(20, 40)], [*(row(i, 0) for i in range(7)), *(row(i, 9) for i in range(40, 50))]]
    path = os.path.join(folder, "feed_lines.parquet")
    schema = "line_id bigint, arrived_at timestamp, posted_at timestamp, handle string, text string"
    seen: set[str] = set()
    for k, rows in enumerate(files):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)
        for name in set(os.listdir(path)) - seen:  # a stream reads files in order of their time
            os.utime(os.path.join(path, name), (1_700_000_000 + 60 * k,) * 2)
        seen = set(os.listdir(path))
    return path


def test_old_copies_in_a_later_file_count(spark):
    tmp = tempfile.mkdtemp(prefix="feed-old-")
    path = _feed_of_three_files(spark, tmp)
    rows = spark.read.parquet(path)
    for name, reduce in (("lines", stream_jobs.line_counts), ("sliding", stream_jobs.sliding_counts), ("words", stream_jobs.word_counts)):
        log = os.path.join(tmp, name, "log")
        s = stream_jobs.read_feed_stream(spark, path, max_files_per_trigger=1)
        query = stream_jobs.run_partial_query(s, reduce, log, os.path.join(tmp, name, "checkpoint"))
        query.awaitTermination()
        assert len([p for p in query.recentProgress if p["numInputRows"] > 0]) == 3
        got, want = stream_jobs.summed(spark.read.parquet(log).drop("batch_id")), reduce(rows)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    log = os.path.join(tmp, "sample", "log")
    s = stream_jobs.read_feed_stream(spark, path, max_files_per_trigger=1)
    stream_jobs.run_partial_query(s, stream_jobs.batch_sample, log, os.path.join(tmp, "sample", "checkpoint")).awaitTermination()
    got, want = stream_jobs.first_per_window(spark.read.parquet(log).drop("batch_id")), stream_jobs.batch_sample(rows)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_jobs_read_a_folder_of_part_files(spark):
    """Every stream job gives the same rows for a table of one file and of several."""
    folder, single = tempfile.mkdtemp(prefix="feed-parts-"), tempfile.mkdtemp(prefix="feed-single-")
    _feed_of_three_files(spark, folder)
    whole = os.path.join(single, "whole")
    spark.read.parquet(os.path.join(folder, "feed_lines.parquet")).coalesce(1).write.parquet(whole)
    [part] = [name for name in os.listdir(whole) if name.startswith("part-")]
    shutil.copyfile(os.path.join(whole, part), os.path.join(single, "feed_lines.parquet"))
    for job in (
        stream_jobs.feed_stream_ingest, stream_jobs.feed_batch_word_count, stream_jobs.feed_batch_line_count, stream_jobs.feed_sliding_line_count,
        stream_jobs.feed_batch_sample, stream_jobs.feed_running_total, stream_jobs.feed_event_time_counts,
    ):
        a, b = job(spark, folder), job(spark, single)
        assert a.count() > 0, job
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, job
    assert stream_jobs.feed_running_total(spark, folder).first()["total"] == 57


def test_late_posts_and_copies_across_batches(spark):
    """Posts up to six hours late, and copies redelivered in a later batch, count once in
    their posting minute even when they arrive after later minutes were already seen."""
    import datetime as dt

    tmp = tempfile.mkdtemp(prefix="feed-late-")
    src = os.path.join(tmp, "source")
    os.makedirs(src)
    t0 = dt.datetime(2026, 3, 2, 0, 0, 0)
    # Feed rows made up for the test: (line_id, arrived_at, posted_at, handle, text).
    first = [(i, t0 + dt.timedelta(minutes=10 * i), t0 + dt.timedelta(minutes=10 * i, seconds=-2), "a", "x")
             for i in range(61)]
    late_arrival = t0 + dt.timedelta(minutes=600, seconds=5)
    second = [
        (100, late_arrival, late_arrival - dt.timedelta(hours=5, minutes=59), "b", "late"),
        (101, late_arrival, late_arrival - dt.timedelta(minutes=30), "b", "late"),
        (5, first[5][1], first[5][2], "a", "x"),
        (102, late_arrival, None, "c", "no posting time"),
    ]
    schema = "line_id bigint, arrived_at timestamp, posted_at timestamp, handle string, text string"
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(os.path.join(src, "feed_lines_0.parquet"))
    spark.createDataFrame(second, schema).coalesce(1).write.parquet(os.path.join(src, "feed_lines_1.parquet"))
    third = [(103, late_arrival, late_arrival - dt.timedelta(hours=5, minutes=50), "d", "late"), (6, first[6][1], first[6][2], "a", "x")]
    spark.createDataFrame(third, schema).coalesce(1).write.parquet(os.path.join(src, "feed_lines_2.parquet"))
    log, ck = os.path.join(tmp, "log"), os.path.join(tmp, "checkpoint")
    s = stream_jobs.read_feed_stream(spark, os.path.join(src, "*"), "*.parquet", max_files_per_trigger=1)
    query = stream_jobs.run_update_query(stream_jobs.event_time_counts(s), log, ck)
    query.awaitTermination()
    assert len([p for p in query.recentProgress if p["numInputRows"] > 0]) == 3
    assert stream_jobs.dropped_as_late(query) == 1  # the copy of line 6, posted nine hours before
    schema_out = stream_jobs.T.StructType([
        stream_jobs.T.StructField("window_start", stream_jobs.T.TimestampType()),
        stream_jobs.T.StructField("n", stream_jobs.T.LongType()),
    ])
    got = stream_jobs.latest(spark, log, ["window_start"], schema_out)
    all_rows = spark.createDataFrame(first + second + third, schema)
    expect = (
        all_rows.where("posted_at IS NOT NULL").dropDuplicates(["line_id"])
        .groupBy(F.window("posted_at", "1 minute").start.alias("window_start")).count()
        .withColumnRenamed("count", "n")
    )
    assert got.count() == expect.count() == 64
    assert got.exceptAll(expect).count() == 0


def test_sessions_and_tags_do_not_depend_on_arrival(spark):
    """Made-up posts: one arrives late and joins two sessions, one is delivered again days later."""
    post = lambda n, minute, text="": (n, START + datetime.timedelta(days=1), START + datetime.timedelta(minutes=minute), "ann", text)
    posts = [post(1, 0, "#Red #red #blue"), post(2, 29, "#red"), post(3, 80, "#blue"), post(4, 110, "#BLUE_1"), post(5, 55, "x#red"), post(1, 0, "#Red #red #blue")]
    whole = [spark.createDataFrame(posts, stream_jobs.FEED_SCHEMA)]
    late = [spark.createDataFrame([posts[k]], stream_jobs.FEED_SCHEMA) for k in (3, 2, 0, 1, 4, 5)]
    for batches in (whole, late):
        log = functools.reduce(lambda a, b: a.unionByName(b), map(stream_jobs.posting_times, batches))
        minutes = lambda t: int((t - START).total_seconds() // 60)
        assert sorted((minutes(r.session_start), minutes(r.session_end), r.n) for r in stream_jobs.sessions(log).collect()) == [(0, 80, 4), (110, 110, 1)]
        log = functools.reduce(lambda a, b: a.unionByName(b), map(stream_jobs.post_tags, batches))
        tags = sorted((minutes(r.hour_start), r.pos, r.tag, r.n, r.n_before) for r in stream_jobs.trending_tags(log).collect())
        assert tags == [(0, 1, "red", 3, 0), (0, 2, "blue", 1, 0), (60, 1, "blue", 1, 1), (60, 2, "blue_1", 1, 0)]
