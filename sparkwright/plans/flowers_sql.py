"""Reference SQL (DuckDB dialect) for the flower jobs, over the raw ``flower_lines`` table."""

from __future__ import annotations

from sparkwright.functions.numeric import DECIMAL_PATTERN

_HEADER = "(SELECT line FROM flower_lines ORDER BY line_id LIMIT 1)"


def _num(expr):
    return f"CASE WHEN regexp_full_match(trim({expr}), '{DECIMAL_PATTERN}') THEN CAST(trim({expr}) AS DOUBLE) END"


FLOWER_ROWS_CTE = f"""
flower_parts AS (
  SELECT line_id, string_split(line, ',') AS f FROM flower_lines WHERE line <> {_HEADER}
),
flower_rows AS (
  SELECT line_id, {_num('f[1]')} AS sepallength, {_num('f[2]')} AS sepalwidth,
    {_num('f[3]')} AS petallength, {_num('f[4]')} AS petalwidth, f[5] AS species
  FROM flower_parts WHERE len(f) = 5
)
"""

FLOWER_INGEST_SQL = f"WITH {FLOWER_ROWS_CTE} SELECT * FROM flower_rows"

FLOWER_ROUND_LABEL_SQL = f"""
WITH p AS (SELECT line_id, line, string_split(line, ',') AS f FROM flower_lines)
SELECT line_id,
  CASE WHEN contains(line, 'Sepal') THEN line
       ELSE concat_ws(',', CAST(CAST(round_even({_num('f[1]')}, 0) AS BIGINT) AS VARCHAR),
                           CAST(CAST(round_even({_num('f[2]')}, 0) AS BIGINT) AS VARCHAR),
                           CAST(CAST(round_even({_num('f[3]')}, 0) AS BIGINT) AS VARCHAR),
                           CAST(CAST(round_even({_num('f[4]')}, 0) AS BIGINT) AS VARCHAR),
                           upper(f[5])) END AS line
FROM p
WHERE contains(line, 'Sepal')
   OR (len(f) = 5 AND {_num('f[1]')} IS NOT NULL AND {_num('f[2]')} IS NOT NULL
       AND {_num('f[3]')} IS NOT NULL AND {_num('f[4]')} IS NOT NULL)
"""

_VALUES = f"""
vals AS (
  SELECT coalesce({_num("string_split(line, ',')[1]")}, 0.0) AS v FROM flower_lines WHERE line <> {_HEADER}
)
"""

FLOWER_MEAN_SEPAL_LENGTH_SQL = f"WITH {_VALUES} SELECT COUNT(*) AS n, sum(v) / COUNT(*) AS mean_sepal_length FROM vals"

FLOWER_COUNT_ABOVE_MEAN_SQL = f"""
WITH {_VALUES}, m AS (SELECT sum(v) / COUNT(*) AS mean_sepal_length FROM vals)
SELECT m.mean_sepal_length, (SELECT COUNT(*) FROM vals WHERE v > m.mean_sepal_length) AS n_above FROM m
"""

FLOWER_PETAL_WIDTH_BY_SPECIES_SQL = f"""
WITH {FLOWER_ROWS_CTE}
SELECT species, COUNT(petalwidth) AS n, avg(petalwidth) AS mean_petal_width FROM flower_rows GROUP BY species
"""

FLOWER_MAX_SEPAL_BY_SPECIES_SQL = f"""
WITH {FLOWER_ROWS_CTE}
SELECT species, max(sepallength) AS max_sepal_length FROM flower_rows GROUP BY species
"""
