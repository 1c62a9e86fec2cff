"""Reference SQL (DuckDB dialect) for the employee jobs, over ``staff_json`` and ``departments``."""

from __future__ import annotations

from sparkwright.functions.numeric import DECIMAL_PATTERN, WHOLE_PATTERN


def _text(key):
    return f"json_extract_string(json, '$.{key}')"


STAFF_ROWS_CTE = f"""
staff_rows AS (
  SELECT line_id, {_text('name')} AS name, {_text('gender')} AS gender, {_text('deptid')} AS deptid,
    CASE WHEN regexp_full_match(trim({_text('age')}), '{WHOLE_PATTERN}')
         THEN TRY_CAST(trim({_text('age')}) AS BIGINT) END AS age,
    CASE WHEN regexp_full_match(trim({_text('salary')}), '{DECIMAL_PATTERN}')
         THEN CAST(trim({_text('salary')}) AS DOUBLE) END AS salary
  FROM staff_json
  WHERE json_valid(json) AND json_type(json) = 'OBJECT'
)
"""

STAFF_INGEST_SQL = f"WITH {STAFF_ROWS_CTE} SELECT * FROM staff_rows"

STAFF_AGE_EQUALS_SQL = f"WITH {STAFF_ROWS_CTE} SELECT line_id, name, age FROM staff_rows WHERE age = 40"

STAFF_COUNT_BY_GENDER_SQL = f"WITH {STAFF_ROWS_CTE} SELECT gender, COUNT(*) AS n FROM staff_rows GROUP BY gender"

STAFF_DEPT_STATS_SQL = f"""
WITH {STAFF_ROWS_CTE}
SELECT deptid, avg(salary) AS avg_salary, max(age) AS max_age FROM staff_rows GROUP BY deptid
"""

STAFF_WITH_DEPARTMENT_SQL = f"""
WITH {STAFF_ROWS_CTE}
SELECT s.line_id, s.name, s.deptid, d.dept_name FROM staff_rows s JOIN departments d ON s.deptid = d.dept_id
"""

STAFF_OVER_30_DEPT_STATS_SQL = f"""
WITH {STAFF_ROWS_CTE}
SELECT d.dept_name, avg(s.salary) AS avg_salary, max(s.age) AS max_age
FROM staff_rows s JOIN departments d ON s.deptid = d.dept_id
WHERE s.age > 30 GROUP BY d.dept_name
"""

STAFF_SALARY_ABOVE_SQL = f"WITH {STAFF_ROWS_CTE} SELECT line_id, name, salary FROM staff_rows WHERE salary > 4000"
