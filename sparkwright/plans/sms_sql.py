"""Reference SQL (DuckDB dialect) for the text message jobs, over the raw ``sms_lines`` table."""

from __future__ import annotations

SMS_ROWS_CTE = r"""
sms_text AS (
  SELECT line_id, CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS text
  FROM sms_lines
),
sms_rows AS (
  SELECT line_id,
    CASE WHEN instr(text, ',') > 0 AND text[1:instr(text, ',') - 1] = 'ham' THEN 0.0 ELSE 1.0 END AS label,
    CASE WHEN instr(text, ',') > 0 THEN text[instr(text, ',') + 1:] ELSE '' END AS message
  FROM sms_text
)
"""

SMS_INGEST_SQL = f"WITH {SMS_ROWS_CTE} SELECT * FROM sms_rows"

# Whitespace as the tokenizer sees it: space, tab, newline, vertical tab, form feed, return.
_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

SMS_TOKENS_SQL = f"""
WITH {SMS_ROWS_CTE}
SELECT line_id,
  CASE WHEN message = '' THEN ['']
       WHEN rtrim(message, {_WS}) = '' THEN []::VARCHAR[]
       ELSE string_split_regex(rtrim(lower(message), {_WS}), '[ \\t\\n\\x0B\\f\\r]') END AS tokens
FROM sms_rows
"""

SMS_SPAM_CAMPAIGNS_SQL = rf"""
WITH RECURSIVE {SMS_ROWS_CTE},
contacts AS (
  SELECT DISTINCT line_id, unnest(list_concat(
    regexp_extract_all(message, '[0-9]{{10,}}'),
    list_transform(regexp_extract_all(message, '(?i:www)\.[A-Za-z0-9][A-Za-z0-9.-]*'), lambda x: rtrim(lower(x), '.')))) AS contact
  FROM sms_rows WHERE label = 1.0
),
reached AS (
  SELECT DISTINCT line_id, line_id AS other FROM contacts
  UNION
  SELECT r.line_id, b.line_id FROM reached r JOIN contacts a ON a.line_id = r.other JOIN contacts b ON b.contact = a.contact
)
SELECT line_id, min(other) AS campaign_id, COUNT(*) AS n_messages FROM reached GROUP BY 1
"""
