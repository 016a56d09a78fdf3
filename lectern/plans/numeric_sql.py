"""DuckDB statements of the number results, over a view named numbers."""

NUMERIC_SUMMARY_SQL = """
SELECT CAST(sum(CAST(number AS BIGINT)) AS BIGINT) AS total, count(*) AS row_count, count(number) AS value_count
FROM numbers"""

NUMBER_ROOTS_SQL = """
SELECT number, CASE WHEN number < 0 THEN CAST('NaN' AS DOUBLE) ELSE sqrt(number) END AS root FROM numbers"""

NUMBER_ROOT_TABLE_SQL = """
SELECT number, CASE WHEN number < 0 THEN CAST('NaN' AS DOUBLE) ELSE sqrt(number) END AS root,
       count(*) AS occurrences
FROM numbers WHERE number IS NOT NULL GROUP BY number"""
