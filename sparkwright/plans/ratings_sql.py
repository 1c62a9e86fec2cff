"""Reference SQL (DuckDB dialect) for the rating totals."""

RATING_SUM_SQL = """
SELECT COUNT(*) AS n_rows, COUNT(rating) AS n_rated, coalesce(sum(rating), 0.0) AS total FROM ratings
"""
