"""Reference SQL (DuckDB dialect) for the bank campaign jobs, over the raw ``bank_lines`` table."""

from __future__ import annotations

from sparkwright.functions.numeric import DECIMAL_PATTERN
from sparkwright.plans.bank import BANK_FIELDS, BANK_HEADER, ENCODED, TRAITS


def _field(i, name, kind):
    raw = f"trim(f[{i + 1}])"
    if kind == "string":
        return f"{raw} AS {name}"
    return f"TRY_CAST(CAST({raw} AS DOUBLE) AS {'DOUBLE' if kind == 'double' else 'INTEGER'}) AS {name}"


_CHECKS = " AND ".join(
    f"coalesce(regexp_full_match(trim(f[{i + 1}]), '{DECIMAL_PATTERN}'), false)"
    for i, (_, kind) in enumerate(BANK_FIELDS)
    if kind != "string"
)
_HEADER = BANK_HEADER.replace("'", "''")

BANK_ROWS_CTE = f"""
bank_parts AS (
  SELECT line_id, string_split(replace(line, '"', ''), ';') AS f FROM bank_lines WHERE line <> '{_HEADER}'
),
bank_rows AS (
  SELECT line_id, {", ".join(_field(i, n, k) for i, (n, k) in enumerate(BANK_FIELDS))}
  FROM bank_parts WHERE len(f) = 17 AND {_CHECKS}
),
bank_encode AS (
  SELECT line_id, age, balance,
    CASE WHEN has_default = 'no' THEN 0.0 ELSE 1.0 END AS default_flag,
    CASE WHEN loan = 'no' THEN 0.0 ELSE 1.0 END AS loan_flag,
    CASE WHEN marital = 'single' THEN 1.0 ELSE 0.0 END AS single,
    CASE WHEN marital = 'married' THEN 1.0 ELSE 0.0 END AS married,
    CASE WHEN marital = 'divorced' THEN 1.0 ELSE 0.0 END AS divorced,
    CASE WHEN education = 'primary' THEN 1.0 ELSE 0.0 END AS primary_ed,
    CASE WHEN education = 'secondary' THEN 1.0 ELSE 0.0 END AS secondary_ed,
    CASE WHEN education = 'tertiary' THEN 1.0 ELSE 0.0 END AS tertiary_ed,
    CASE WHEN outcome = 'no' THEN 0.0 ELSE 1.0 END AS outcome_flag
  FROM bank_rows
)
"""

BANK_INGEST_SQL = f"WITH {BANK_ROWS_CTE} SELECT * FROM bank_rows"

BANK_ENCODE_SQL = f"WITH {BANK_ROWS_CTE} SELECT * FROM bank_encode"

BANK_DESCRIBE_SQL = f"WITH {BANK_ROWS_CTE} " + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, COUNT({c}) AS n, avg({c}) AS mean,
      CASE WHEN COUNT({c}) > 1 THEN stddev_samp({c}) END AS stddev, min({c}) AS min, max({c}) AS max FROM bank_encode"""
    for c in ENCODED
)

BANK_CORRELATIONS_SQL = f"WITH {BANK_ROWS_CTE} " + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name,
      CASE WHEN stddev_samp({c}) FILTER (WHERE outcome_flag IS NOT NULL) > 0
            AND stddev_samp(outcome_flag) FILTER (WHERE {c} IS NOT NULL) > 0
           THEN greatest(-1.0, least(1.0, covar_samp({c}, outcome_flag)
             / (stddev_samp({c}) FILTER (WHERE outcome_flag IS NOT NULL)
                * stddev_samp(outcome_flag) FILTER (WHERE {c} IS NOT NULL)))) END AS corr
    FROM bank_encode"""
    for c in ENCODED
)

BANK_JOB_INDEX_SQL = f"""
WITH {BANK_ROWS_CTE}
SELECT job, COUNT(*) AS n, CAST(row_number() OVER (ORDER BY COUNT(*) DESC, job) - 1 AS DOUBLE) AS job_index
FROM bank_rows WHERE job IS NOT NULL GROUP BY job
"""

_TRAITS = " UNION ALL ".join(f"SELECT line_id, {i} AS pos, '{c}=' || {c} AS trait FROM bank_rows" for i, c in enumerate(TRAITS))

BANK_TARGET_GROUPS_SQL = f"""
WITH {BANK_ROWS_CTE},
own AS ({_TRAITS}),
chosen AS (
  SELECT line_id, []::VARCHAR[] AS t FROM bank_rows
  UNION ALL SELECT line_id, [trait] FROM own
  UNION ALL SELECT a.line_id, [a.trait, b.trait] FROM own a JOIN own b ON a.line_id = b.line_id AND a.pos < b.pos
  UNION ALL SELECT a.line_id, [a.trait, b.trait, c.trait] FROM own a JOIN own b ON a.line_id = b.line_id AND a.pos < b.pos
    JOIN own c ON a.line_id = c.line_id AND b.pos < c.pos
),
large AS (
  SELECT t, count(*) AS n, count(*) FILTER (WHERE outcome_flag = 1) AS responders
  FROM chosen JOIN bank_encode USING (line_id) GROUP BY t HAVING 100 * count(*) >= (SELECT count(*) FROM bank_rows)
)
SELECT array_to_string(g.t, ';') AS traits, n, responders, responders / n AS rate FROM large g
WHERE len(t) > 0 AND NOT EXISTS (
  SELECT 1 FROM large s WHERE len(s.t) < len(g.t) AND list_has_all(g.t, s.t) AND s.responders * g.n >= g.responders * s.n
)
"""
