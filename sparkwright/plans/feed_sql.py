"""Reference SQL (DuckDB dialect) for the batch feed jobs and the shared vocabulary."""

from __future__ import annotations

from sparkwright.plans.sms_sql import SMS_ROWS_CTE

FEED_DEDUPE_SQL = "SELECT DISTINCT line_id, arrived_at, posted_at, handle, text FROM feed_lines"

FEED_LINES_PER_HANDLE_SQL = """
SELECT handle, COUNT(*) AS n FROM (SELECT DISTINCT line_id, handle FROM feed_lines) GROUP BY handle
"""

# DuckDB upper-cases the sharp s to the capital sharp s; full case mapping gives SS.
FEED_UPPER_TEXT_SQL = "SELECT line_id, upper(replace(text, 'ß', 'ss')) AS text_upper FROM feed_lines"

FEED_LINE_COUNT_SQL = """
SELECT COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE contains(text, 'sequel')) AS n_with_s FROM feed_lines
"""

_WORDS = f"""
WITH {SMS_ROWS_CTE},
sms_words AS (SELECT DISTINCT unnest(string_split(message, ' ')) AS word FROM sms_rows),
feed_words AS (SELECT DISTINCT unnest(string_split(text, ' ')) AS word FROM feed_lines WHERE text IS NOT NULL)
"""

VOCABULARY_UNION_SQL = f"""
{_WORDS}
SELECT word FROM sms_words WHERE word <> '' UNION SELECT word FROM feed_words WHERE word <> ''
"""

VOCABULARY_OVERLAP_SQL = f"""
{_WORDS}
SELECT word FROM sms_words WHERE word <> '' INTERSECT SELECT word FROM feed_words WHERE word <> ''
"""

FEED_LATE_POSTS_SQL = """
SELECT date_trunc('hour', arrived_at) AS arrival_hour, COUNT(*) AS n_lines,
  COUNT(*) FILTER (WHERE epoch_us(arrived_at) - epoch_us(posted_at) > 600000000) AS n_late,
  max(epoch_us(arrived_at) - epoch_us(posted_at)) / 1e6 AS max_lag_seconds
FROM (SELECT DISTINCT line_id, arrived_at, posted_at FROM feed_lines)
GROUP BY 1
"""
