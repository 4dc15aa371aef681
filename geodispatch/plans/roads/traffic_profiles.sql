-- The worse reading of each road and instant, averaged by road and then by class.
WITH instants AS (
    SELECT way_id, hour(utc(observed_at)) AS hour_of_day, max(factor) AS factor
    FROM traffic_readings WHERE isfinite(factor) AND factor > 0 GROUP BY way_id, observed_at
),
roads AS (
    SELECT way_id, hour_of_day, count(*) AS n, avg(factor) AS mean, max(factor) AS worst FROM instants GROUP BY ALL
)
SELECT tags['highway'] AS highway, hour_of_day::INT AS hour_of_day, count(*) AS n_roads, sum(n)::BIGINT AS n_readings,
       avg(mean) AS mean_factor, max(worst) AS worst_factor
FROM roads JOIN drivable_ways USING (way_id)
GROUP BY ALL
