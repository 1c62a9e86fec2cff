"""Reference SQL (DuckDB dialect) for the credit reports, used to test the Spark jobs.

Each constant states in plain SQL what the job of the same name returns, over the raw
``card_lines`` table. The shared steps are common table expressions built once below.
"""

from __future__ import annotations

from sparkwright.functions.numeric import DECIMAL_PATTERN
from sparkwright.plans.credit import BILL_AMOUNTS, CARD_FIELDS, CARD_TEXT_FIELDS, PAY_AMOUNTS, PAY_DELAYS

_NUMERIC_CHECKS = " AND ".join(
    f"coalesce(regexp_full_match(trim(f[{i + 1}]), '{DECIMAL_PATTERN}'), false)"
    for i, name in enumerate(CARD_FIELDS)
    if name not in CARD_TEXT_FIELDS
)
_TYPED = ", ".join(
    f"trim(f[{i + 1}]) AS {name}" if name in CARD_TEXT_FIELDS else f"CAST(trim(f[{i + 1}]) AS DOUBLE) AS {name}"
    for i, name in enumerate(CARD_FIELDS)
)


def _sum(cols, wrap="{}"):
    return "(" + " + ".join(wrap.format(c) for c in cols) + ")"


CREDIT_ROWS_CTE = f"""
kept AS (
  SELECT line_id, batch_name, string_split(replace(line, '"', ''), ',') AS f
  FROM card_lines
  WHERE NOT contains(line, 'EDUCATION') AND NOT contains(line, 'aaaaaa')
),
credit_rows AS (
  SELECT line_id, batch_name, {_TYPED}
  FROM kept
  WHERE len(f) = 25 AND trim(f[1]) <> '' AND trim(f[3]) IN ('1', '2', 'M', 'F') AND {_NUMERIC_CHECKS}
),
credit_features AS (
  SELECT line_id, custid, limit_bal,
    CASE WHEN sex IN ('1', 'M') THEN 1.0 ELSE 2.0 END AS sex,
    education, marriage,
    round_even(age / 10.0, 0) * 10.0 AS age,
    round_even({_sum(PAY_DELAYS, 'abs({})')} / 6.0, 0) AS avg_pay_dur,
    abs({_sum(BILL_AMOUNTS)} / 6.0) AS avg_bill_amt,
    {_sum(PAY_AMOUNTS)} / 6.0 AS avg_pay_amt,
    abs(round_even(({_sum(PAY_AMOUNTS)} / 6.0) / NULLIF({_sum(BILL_AMOUNTS)} / 6.0 + 1, 0) * 100.0 / 25.0, 0) * 25.0)
      AS per_paid,
    defaulted
  FROM credit_rows
),
credit_decode AS (
  SELECT f.*, s.sex_name, e.ed_str, m.marr_desc
  FROM credit_features f
  JOIN (VALUES (1.0, 'Male'), (2.0, 'Female')) s(code, sex_name) ON f.sex = s.code
  JOIN (VALUES (1.0, 'Graduate'), (2.0, 'University'), (3.0, 'High School'), (4.0, 'Others'))
    e(code, ed_str) ON f.education = e.code
  JOIN (VALUES (1.0, 'Single'), (2.0, 'Married'), (3.0, 'Others')) m(code, marr_desc) ON f.marriage = m.code
)
"""

CREDIT_INGEST_SQL = f"WITH {CREDIT_ROWS_CTE} SELECT * FROM credit_rows"

CREDIT_FEATURES_SQL = f"WITH {CREDIT_ROWS_CTE} SELECT * FROM credit_features"

CREDIT_FEATURES_CLAMPED_SQL = f"""
WITH {CREDIT_ROWS_CTE}
SELECT line_id, custid, limit_bal,
  CASE WHEN sex IN ('1', 'M') THEN 1.0 ELSE 2.0 END AS sex,
  education, marriage,
  round(age / 10.0, 0) * 10.0 + 0.0 AS age,
  round({_sum(PAY_DELAYS, 'greatest({}, 0.0)')} / 6.0, 0) + 0.0 AS avg_pay_dur,
  {_sum(BILL_AMOUNTS)} / 6.0 AS avg_bill_amt,
  {_sum(PAY_AMOUNTS)} / 6.0 AS avg_pay_amt,
  round(({_sum(PAY_AMOUNTS)} / 6.0) / NULLIF({_sum(BILL_AMOUNTS)} / 6.0 + 1, 0) * 100.0 / 25.0, 0) * 25.0 + 0.0
    AS per_paid,
  defaulted
FROM credit_rows
"""

CREDIT_DECODE_SQL = f"WITH {CREDIT_ROWS_CTE} SELECT * FROM credit_decode"

_RATE = """COUNT(*) AS total, COUNT(*) FILTER (WHERE defaulted = 1) AS defaults,
  CAST(round(COUNT(*) FILTER (WHERE defaulted = 1) * 100.0 / COUNT(*), 0) AS BIGINT) AS per_default"""

DEFAULT_RATE_BY_SEX_SQL = f"""
WITH {CREDIT_ROWS_CTE}
SELECT sex_name, {_RATE} FROM credit_decode GROUP BY sex_name
"""

DEFAULT_RATE_BY_MARRIAGE_EDUCATION_SQL = f"""
WITH {CREDIT_ROWS_CTE}
SELECT marr_desc, ed_str, {_RATE} FROM credit_decode GROUP BY marr_desc, ed_str ORDER BY 1, 2
"""

DEFAULT_RATE_BY_PAY_DELAY_SQL = f"""
WITH {CREDIT_ROWS_CTE}
SELECT CAST(avg_pay_dur AS BIGINT) AS avg_pay_dur, {_RATE} FROM credit_decode GROUP BY 1 ORDER BY 1
"""

_CORR_COLUMNS = [
    "limit_bal", "sex", "education", "marriage", "age",
    "avg_pay_dur", "avg_bill_amt", "avg_pay_amt", "per_paid", "defaulted",
]

CREDIT_CORRELATIONS_SQL = f"WITH {CREDIT_ROWS_CTE} " + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name,
      CASE WHEN stddev_samp({c}) FILTER (WHERE defaulted IS NOT NULL) > 0
            AND stddev_samp(defaulted) FILTER (WHERE {c} IS NOT NULL) > 0
           THEN greatest(-1.0, least(1.0, covar_samp({c}, defaulted)
             / (stddev_samp({c}) FILTER (WHERE defaulted IS NOT NULL)
                * stddev_samp(defaulted) FILTER (WHERE {c} IS NOT NULL)))) END AS corr
    FROM credit_features"""
    for c in _CORR_COLUMNS
)

CREDIT_DESCRIBE_SQL = f"WITH {CREDIT_ROWS_CTE} " + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, COUNT({c}) AS n, avg({c}) AS mean,
      CASE WHEN COUNT({c}) > 1 THEN stddev_samp({c}) END AS stddev, min({c}) AS min, max({c}) AS max
    FROM credit_features"""
    for c in _CORR_COLUMNS
)

CREDIT_SPLIT_SQL = f"""
WITH {CREDIT_ROWS_CTE}
SELECT line_id, custid,
  CAST(('0x' || substr(md5(custid), 1, 8))::UBIGINT % 100 AS INTEGER) AS bucket,
  CASE WHEN ('0x' || substr(md5(custid), 1, 8))::UBIGINT % 100 < 70 THEN 'train' ELSE 'test' END AS part
FROM credit_decode
"""

CARD_FIRST_LINES_SQL = "SELECT line_id, batch_name, line FROM card_lines ORDER BY line_id LIMIT 10"

# Multinomial naive Bayes with additive smoothing 1, fitted on the train side of the
# split and applied to the test side; class 0 wins ties.
_NB_FEATURES = [
    "age", "avg_bill_amt", "avg_pay_amt", "avg_pay_dur", "education",
    "limit_bal", "marriage", "per_paid", "sex",
]
_NB_SCORE = " + ".join(f"t.{c} * ln((c.s_{c} + 1) / (c.s_all + 9))" for c in _NB_FEATURES)

CREDIT_NAIVE_BAYES_SQL = f"""
WITH {CREDIT_ROWS_CTE},
split AS (
  SELECT *, ('0x' || substr(md5(custid), 1, 8))::UBIGINT % 100 < 70 AS is_train
  FROM credit_decode WHERE per_paid IS NOT NULL
),
classes AS (
  SELECT defaulted AS cls, COUNT(*) AS n_c,
    {", ".join(f"sum({c}) AS s_{c}" for c in _NB_FEATURES)},
    {" + ".join(f"sum({c})" for c in _NB_FEATURES)} AS s_all
  FROM split WHERE is_train GROUP BY defaulted
),
n_train AS (SELECT sum(n_c) AS n FROM classes),
scores AS (
  SELECT t.line_id, t.defaulted, c.cls,
    ln((c.n_c + 1) / (n_train.n + 2)) + {_NB_SCORE} AS score
  FROM split t CROSS JOIN classes c CROSS JOIN n_train
  WHERE NOT t.is_train
)
SELECT line_id, defaulted,
  CASE WHEN max(score) FILTER (WHERE cls = 1) > max(score) FILTER (WHERE cls = 0) THEN 1.0 ELSE 0.0 END
    AS prediction
FROM scores GROUP BY line_id, defaulted
"""

CREDIT_WEIGHTED_F1_SQL = f"""
WITH nb AS ({CREDIT_NAIVE_BAYES_SQL}),
cells AS (SELECT defaulted, prediction, COUNT(*) AS n FROM nb GROUP BY ALL),
actual AS (SELECT defaulted AS c, sum(n) AS actual_n,
             sum(CASE WHEN defaulted = prediction THEN n ELSE 0 END) AS tp FROM cells GROUP BY 1),
pred AS (SELECT prediction AS c, sum(n) AS pred_n FROM cells GROUP BY 1),
per_class AS (
  SELECT a.c, a.actual_n, a.tp,
    coalesce(a.tp / p.pred_n, 0.0) AS p, a.tp / a.actual_n AS r
  FROM actual a LEFT JOIN pred p ON a.c = p.c
)
SELECT CAST(sum(actual_n) AS BIGINT) AS n, sum(tp) / sum(actual_n) AS accuracy,
  sum(CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END * actual_n) / sum(actual_n) AS weighted_f1
FROM per_class
"""

CREDIT_STANDARDIZE_SQL = f"""
WITH {CREDIT_ROWS_CTE},
stats AS (
  SELECT {", ".join(f"avg({c}) AS m_{c}, stddev_samp({c}) AS s_{c}" for c in ["sex", "education", "marriage", "age"])}
  FROM credit_decode
)
SELECT line_id, custid,
  {", ".join(f"CASE WHEN s_{c} <> 0 THEN ({c} - m_{c}) / s_{c} END AS {c}_z" for c in ["sex", "education", "marriage", "age"])}
FROM credit_decode CROSS JOIN stats
"""

_REASON = (
    "CASE WHEN len(f) <> 25 THEN 'field_count' WHEN trim(f[1]) = '' THEN 'empty_custid' "
    "WHEN trim(f[3]) NOT IN ('1', '2', 'M', 'F') THEN 'bad_sex' "
    + " ".join(
        f"WHEN NOT coalesce(regexp_full_match(trim(f[{i + 1}]), '{DECIMAL_PATTERN}'), false) THEN 'not_numeric:{name}'"
        for i, name in enumerate(CARD_FIELDS)
        if name not in CARD_TEXT_FIELDS
    )
    + " END"
)

CREDIT_QUARANTINE_LINES_SQL = f"""
WITH {CREDIT_ROWS_CTE},
reasons AS (SELECT line_id, {_REASON} AS reason FROM kept)
SELECT r.line_id, l.line, r.reason FROM reasons r JOIN card_lines l USING (line_id) WHERE r.reason IS NOT NULL
"""

CREDIT_INGEST_COUNTS_SQL = f"""
WITH {CREDIT_ROWS_CTE},
c AS (SELECT (SELECT COUNT(*) FROM card_lines) AS n_read, (SELECT COUNT(*) FROM kept) AS n_kept,
             (SELECT COUNT(*) FROM credit_rows) AS n_ok)
SELECT 'read' AS outcome, n_read AS n FROM c
UNION ALL SELECT 'dropped', n_read - n_kept FROM c
UNION ALL SELECT 'rejected', n_kept - n_ok FROM c WHERE n_kept > n_ok
UNION ALL SELECT 'accepted', n_ok FROM c WHERE n_ok > 0
"""

CREDIT_CURRENT_CUSTOMERS_SQL = f"""
WITH {CREDIT_ROWS_CTE}
SELECT custid, * EXCLUDE (custid) FROM credit_rows
QUALIFY row_number() OVER (PARTITION BY custid ORDER BY batch_name DESC, line_id DESC) = 1
"""

_DRIFT_COLUMNS = [
    "limit_bal", "sex", "education", "marriage", "age", "avg_pay_dur", "avg_bill_amt", "avg_pay_amt", "per_paid", "defaulted",
]
_DRIFT_VALUES = " UNION ALL ".join(f"SELECT batch_name, '{c}' AS column_name, {c} AS value FROM batched" for c in _DRIFT_COLUMNS)

# The k-th cut is the k * n / 10-th of the base's n values in order, rounded up.
CREDIT_DRIFT_SQL = f"""
WITH {CREDIT_ROWS_CTE},
batched AS (SELECT f.*, r.batch_name FROM credit_features f JOIN card_lines r USING (line_id)),
vals AS ({_DRIFT_VALUES}),
base AS (
  SELECT column_name, list_sort(list(value) FILTER (WHERE value IS NOT NULL)) AS v
  FROM vals WHERE batch_name = (SELECT min(batch_name) FROM batched) GROUP BY 1
),
cuts AS (SELECT column_name, list_transform(range(1, 10), lambda k: v[(k * len(v) + 9) // 10]) AS c FROM base),
binned AS (
  SELECT batch_name, column_name, COUNT(*) AS n,
    CASE WHEN value IS NULL THEN -1 ELSE len(list_filter(c, lambda x: x < value)) END AS bin
  FROM vals JOIN cuts USING (column_name) GROUP BY 1, 2, 4
),
sizes AS (SELECT batch_name, column_name, CAST(SUM(n) AS BIGINT) AS n FROM binned GROUP BY 1, 2),
shares AS (
  SELECT s.batch_name, s.column_name, s.n, b.bin, greatest(coalesce(x.n, 0) / s.n, 0.0001) AS share
  FROM sizes s CROSS JOIN range(-1, 10) b(bin)
  LEFT JOIN binned x ON x.batch_name = s.batch_name AND x.column_name = s.column_name AND x.bin = b.bin
)
SELECT p.batch_name, p.column_name, p.n, SUM((p.share - q.share) * ln(p.share / q.share)) AS psi
FROM shares p JOIN shares q ON q.column_name = p.column_name AND q.bin = p.bin
  AND q.batch_name = (SELECT min(batch_name) FROM batched)
GROUP BY 1, 2, 3
"""
