"""Reference SQL (DuckDB dialect) for the nightly load's account of lines, over the seven raw tables."""

from __future__ import annotations

from sparkwright.plans import bank_sql
from sparkwright.plans.bank import BANK_HEADER
from sparkwright.plans import cars_sql
from sparkwright.plans import credit_sql
from sparkwright.plans import flowers_sql
from sparkwright.plans import mpg_sql
from sparkwright.plans import sms_sql
from sparkwright.plans import staff_sql

# Each source with the lines that its rules drop and the rows that they type.
_SOURCES = [
    ("card_lines", "contains(line, 'EDUCATION') OR contains(line, 'aaaaaa') OR line IS NULL", credit_sql.CREDIT_INGEST_SQL),
    ("bank_lines", f"line = '{BANK_HEADER}' OR line IS NULL", bank_sql.BANK_INGEST_SQL),
    ("sms_lines", "false", sms_sql.SMS_INGEST_SQL),
    ("car_lines", "line = (SELECT line FROM car_lines ORDER BY line_id LIMIT 1) OR line IS NULL", cars_sql.CAR_INGEST_SQL),
    ("mpg_lines", "contains(line, 'CYLINDERS') OR line IS NULL", mpg_sql.MPG_CLEAN_SQL),
    ("flower_lines", "line = (SELECT line FROM flower_lines ORDER BY line_id LIMIT 1) OR line IS NULL", flowers_sql.FLOWER_INGEST_SQL),
    ("staff_json", "false", staff_sql.STAFF_INGEST_SQL),
]

NIGHTLY_LOAD_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS source, n_read, n_dropped, n_read - n_dropped - n_loaded AS n_rejected, n_loaded
    FROM (SELECT count(*) AS n_read, count(*) FILTER (WHERE {dropped}) AS n_dropped, (SELECT count(*) FROM ({rows})) AS n_loaded FROM {name})"""
    for name, dropped, rows in _SOURCES
)
