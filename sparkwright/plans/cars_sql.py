"""Reference SQL (DuckDB dialect) for the car catalogue jobs, over the raw ``car_lines`` table."""

from __future__ import annotations

from sparkwright.functions.numeric import DECIMAL_PATTERN, WHOLE_PATTERN

_HEADER = "(SELECT line FROM car_lines ORDER BY line_id LIMIT 1)"
_NAMES = ["make", "fueltype", "aspire", "doors", "body", "drive", "cylinders", "hp", "rpm", "mpg_city", "mpg_hwy", "price"]
_NUMERIC = {"hp", "rpm", "mpg_city", "mpg_hwy", "price"}


def _typed(i, name):
    if name in _NUMERIC:
        return (
            f"CASE WHEN regexp_full_match(trim(f[{i + 1}]), '{WHOLE_PATTERN}') "
            f"THEN TRY_CAST(trim(f[{i + 1}]) AS BIGINT) END AS {name}"
        )
    return f"f[{i + 1}] AS {name}"


CAR_ROWS_CTE = f"""
car_parts AS (
  SELECT line_id, string_split(line, ',') AS f FROM car_lines WHERE line <> {_HEADER}
),
car_rows AS (
  SELECT line_id, {", ".join(_typed(i, n) for i, n in enumerate(_NAMES))}
  FROM car_parts WHERE len(f) = 12
)
"""

CAR_INGEST_SQL = f"WITH {CAR_ROWS_CTE} SELECT * FROM car_rows"

CAR_CLEANSE_SQL = f"""
WITH {CAR_ROWS_CTE}
SELECT line_id, concat_ws(',', f[1], f[2], f[3], CASE WHEN f[4] = 'two' THEN '2' ELSE '4' END, f[5], upper(f[6]),
  f[7], f[8], f[9], f[10], f[11], f[12]) AS line
FROM car_parts WHERE len(f) = 12
"""

CAR_TAB_EXPORT_SQL = "SELECT line_id, replace(line, ',', chr(9)) AS line_tab FROM car_lines"

CAR_MAKE_MENTIONS_SQL = """
SELECT COUNT(*) AS n_lines, CAST(coalesce(sum(len(string_split(line, ','))), 0) AS BIGINT) AS n_fields
FROM car_lines WHERE contains(line, 'korvan')
"""

CAR_SHORTEST_LINE_SQL = """
SELECT line, CAST(length(line) AS INTEGER) AS n_chars FROM car_lines ORDER BY length(line), line LIMIT 1
"""

CAR_MEAN_CITY_MPG_SQL = f"""
SELECT COUNT(*) AS n,
  sum(coalesce(CASE WHEN regexp_full_match(trim(string_split(line, ',')[10]), '{DECIMAL_PATTERN}')
                    THEN CAST(trim(string_split(line, ',')[10]) AS DOUBLE) END, 0.0)) / COUNT(*) AS mean_mpg_city
FROM car_lines WHERE line <> {_HEADER}
"""

CAR_MEAN_HP_BY_MAKE_SQL = f"""
WITH {CAR_ROWS_CTE}
SELECT make, COUNT(hp) AS n_hp, avg(hp)::DOUBLE AS mean_hp FROM car_rows GROUP BY make
"""

CAR_BODY_COUNTS_SQL = """
SELECT COUNT(*) FILTER (WHERE contains(line, 'sedan')) AS n_sedan,
       COUNT(*) FILTER (WHERE contains(line, 'hatchback')) AS n_hatchback
FROM car_lines
"""

CAR_MAKE_BODY_PAIRS_SQL = f"WITH {CAR_ROWS_CTE} SELECT DISTINCT make, body FROM car_rows"

CAR_HP_OVER_SQL = f"WITH {CAR_ROWS_CTE} SELECT line_id, make, hp FROM car_rows WHERE hp > 200"

CAR_ENCODE_SQL = f"""
WITH {CAR_ROWS_CTE}
SELECT line_id,
  CASE WHEN doors = 'two' THEN 1.0 ELSE 2.0 END AS doors,
  CASE WHEN body = 'sedan' THEN 1.0 ELSE 2.0 END AS body,
  CAST(hp AS DOUBLE) AS hp, CAST(rpm AS DOUBLE) AS rpm, CAST(mpg_city AS DOUBLE) AS mpg_city
FROM car_rows WHERE hp IS NOT NULL AND rpm IS NOT NULL AND mpg_city IS NOT NULL
"""

CAR_QUARANTINE_LINES_SQL = f"""
SELECT line_id, line, 'field_count' AS reason FROM car_lines
WHERE line <> {_HEADER} AND len(string_split(line, ',')) <> 12
"""
