"""Reference SQL (DuckDB dialect) for the payment delay forecast, over the raw ``card_lines`` table."""

from __future__ import annotations

from sparkwright.plans.credit_sql import CREDIT_CURRENT_CUSTOMERS_SQL

_MOVES = " UNION ALL ".join(f"SELECT pay_{i + 1} AS a, pay_{i} AS b FROM customers" for i in range(1, 6))
_DELAYS = " UNION ".join(f"SELECT pay_{i} AS delay FROM customers" for i in range(1, 7))
_MONTHS = ", ".join(
    f"""month{k} AS (SELECT b AS delay, sum(customers * rate) AS customers, sum(debt * rate) AS debt
    FROM month{k - 1} JOIN rates ON delay = a GROUP BY b)"""
    for k in range(1, 7)
)

CREDIT_DELAY_FORECAST_SQL = f"""
WITH customers AS ({CREDIT_CURRENT_CUSTOMERS_SQL}),
moves AS ({_MOVES}),
delays AS ({_DELAYS}),
rates AS (
  SELECT x.delay AS a, y.delay AS b,
    CASE WHEN (SELECT count(*) FROM moves WHERE a = x.delay) = 0 THEN CASE WHEN x.delay = y.delay THEN 1.0 ELSE 0.0 END
    ELSE (SELECT count(*) FROM moves WHERE a = x.delay AND b = y.delay)::DOUBLE / (SELECT count(*) FROM moves WHERE a = x.delay) END AS rate
  FROM delays x, delays y
),
month0 AS (
  SELECT delay, count(custid)::DOUBLE AS customers, coalesce(sum(greatest(bill_amt1, 0)), 0) AS debt
  FROM delays LEFT JOIN customers ON pay_1 = delay GROUP BY delay
),
{_MONTHS}
""" + " UNION ALL ".join(f"SELECT {k} AS months_ahead, delay, customers, debt FROM month{k}" for k in range(7))
