-- Each table's share of rows that fail no check.
WITH bad AS (SELECT table_name, count(*) AS n FROM checked_rows WHERE list_count(failed) > 0 GROUP BY table_name)
SELECT table_name, count(*)::INT AS n_checks, count(*) FILTER (n_failed = 0)::INT AS n_checks_passed, n_rows,
       coalesce(n, 0) AS n_bad_rows, if(n_rows = 0, 1, 1 - n_bad_rows / n_rows) AS score
FROM quality_checks LEFT JOIN bad USING (table_name)
GROUP BY table_name, n_rows, n
