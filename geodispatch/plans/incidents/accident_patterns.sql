-- Incidents by year, weekday and hour, with all subtotals.
SELECT coalesce(y, -1)::INT AS start_year,
       coalesce(d, -1)::INT AS start_weekday,
       coalesce(h, -1)::INT AS start_hour,
       count(*) AS n_incidents,
       count(*) FILTER (severity >= 3) AS n_severe,
       avg(severity) AS avg_severity
FROM (SELECT year(start_time) AS y, isodow(start_time) AS d, hour(start_time) AS h, severity FROM silver_incidents)
GROUP BY CUBE (y, d, h)
HAVING count(*) > 0
