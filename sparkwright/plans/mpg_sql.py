"""Reference SQL (DuckDB dialect) for the fuel economy jobs, over the raw ``mpg_lines`` table."""

from __future__ import annotations

from sparkwright.functions.numeric import DECIMAL_PATTERN

_NAMES = ["mpg", "cylinders", "displacement", "horsepower", "weight", "acceleration", "modelyear"]


def _ok(i):
    return f"coalesce(regexp_full_match(trim(f[{i}]), '{DECIMAL_PATTERN}'), false)"


def _num(i):
    return f"CASE WHEN {_ok(i)} THEN CAST(trim(f[{i}]) AS DOUBLE) END"


MPG_ROWS_CTE = f"""
mpg_parts AS (
  SELECT line_id, string_split(line, ',') AS f FROM mpg_lines WHERE NOT contains(line, 'CYLINDERS')
),
mpg_rows AS (
  SELECT line_id, {_num(1)} AS mpg, {_num(2)} AS cylinders, {_num(3)} AS displacement,
    coalesce({_num(4)}, 80.0) AS horsepower, {_num(5)} AS weight, {_num(6)} AS acceleration,
    {_num(7)} AS modelyear, f[8] AS name
  FROM mpg_parts
  WHERE len(f) = 8 AND {_ok(1)} AND {_ok(2)} AND {_ok(3)} AND {_ok(5)} AND {_ok(6)} AND {_ok(7)}
)
"""

MPG_CLEAN_SQL = f"WITH {MPG_ROWS_CTE} SELECT * FROM mpg_rows"

MPG_DESCRIBE_SQL = f"WITH {MPG_ROWS_CTE} " + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, COUNT({c}) AS n, avg({c}) AS mean,
      CASE WHEN COUNT({c}) > 1 THEN stddev_samp({c}) END AS stddev, min({c}) AS min, max({c}) AS max FROM mpg_rows"""
    for c in _NAMES
)

MPG_CORRELATIONS_SQL = f"WITH {MPG_ROWS_CTE} " + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name,
      CASE WHEN stddev_samp({c}) > 0 AND stddev_samp(mpg) > 0
           THEN greatest(-1.0, least(1.0, covar_samp({c}, mpg) / (stddev_samp({c}) * stddev_samp(mpg)))) END AS corr
    FROM mpg_rows"""
    for c in _NAMES
)
