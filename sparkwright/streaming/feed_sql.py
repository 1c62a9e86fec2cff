"""Reference SQL (DuckDB dialect) for the feed stream jobs, stated over the whole ``feed_lines`` table.

A finished replay of the stream must equal these batch results. Windows are aligned to
the epoch: the start of a row's window is its time in microseconds rounded down to a
multiple of the window width.
"""

_W3 = "make_timestamp((epoch_us(arrived_at) // 3000000) * 3000000)"

FEED_STREAM_INGEST_SQL = "SELECT line_id, arrived_at, posted_at, handle, text FROM feed_lines"

FEED_BATCH_LINE_COUNT_SQL = f"SELECT {_W3} AS window_start, COUNT(*) AS n FROM feed_lines GROUP BY 1"

FEED_BATCH_WORD_COUNT_SQL = f"""
SELECT window_start, word, COUNT(*) AS n
FROM (SELECT {_W3} AS window_start, unnest(string_split(text, ' ')) AS word FROM feed_lines WHERE text IS NOT NULL)
GROUP BY 1, 2
"""

FEED_SLIDING_LINE_COUNT_SQL = f"""
SELECT window_start, window_start + INTERVAL 6 SECOND AS window_end, COUNT(*) AS n
FROM (SELECT {_W3} AS window_start FROM feed_lines
      UNION ALL SELECT {_W3} - INTERVAL 3 SECOND FROM feed_lines)
GROUP BY 1
"""

FEED_RUNNING_TOTAL_SQL = "SELECT COUNT(*) AS total FROM feed_lines"

FEED_EVENT_TIME_COUNTS_SQL = """
SELECT make_timestamp((epoch_us(posted_at) // 60000000) * 60000000) AS window_start, COUNT(*) AS n
FROM (SELECT DISTINCT line_id, posted_at FROM feed_lines WHERE posted_at IS NOT NULL)
GROUP BY 1
"""

FEED_BATCH_SAMPLE_SQL = f"""
SELECT window_start, pos, line_id, text FROM (
  SELECT {_W3} AS window_start, line_id, text,
    CAST(row_number() OVER (PARTITION BY {_W3} ORDER BY line_id) AS INTEGER) AS pos
  FROM feed_lines)
WHERE pos <= 5
"""

FEED_SESSIONS_SQL = """
WITH posts AS (SELECT DISTINCT line_id, handle, posted_at FROM feed_lines WHERE posted_at IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN posted_at - lag(posted_at) OVER w < INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins
  FROM posts WINDOW w AS (PARTITION BY handle ORDER BY posted_at, line_id)
),
numbered AS (SELECT *, SUM(begins) OVER (PARTITION BY handle ORDER BY posted_at, line_id ROWS UNBOUNDED PRECEDING) AS session FROM marked)
SELECT handle, min(posted_at) AS session_start, max(posted_at) AS session_end, COUNT(*) AS n
FROM numbered GROUP BY handle, session
"""

FEED_TRENDING_TAGS_SQL = r"""
WITH posts AS (SELECT DISTINCT line_id, posted_at, text FROM feed_lines WHERE posted_at IS NOT NULL AND text IS NOT NULL),
used AS (
  SELECT DISTINCT line_id, make_timestamp((epoch_us(posted_at) // 3600000000) * 3600000000) AS hour_start,
    lower(unnest(regexp_extract_all(text, '#([\p{L}\p{Nd}_]+)', 1))) AS tag
  FROM posts
),
counts AS (SELECT hour_start, tag, COUNT(*) AS n FROM used GROUP BY 1, 2)
SELECT c.hour_start, CAST(row_number() OVER (PARTITION BY c.hour_start ORDER BY c.n DESC, c.tag) AS INTEGER) AS pos,
  c.tag, c.n, coalesce(b.n, 0) AS n_before
FROM counts c LEFT JOIN counts b ON b.tag = c.tag AND b.hour_start = c.hour_start - INTERVAL 1 HOUR
QUALIFY pos <= 10
"""
