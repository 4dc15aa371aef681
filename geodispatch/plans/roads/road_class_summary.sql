-- Counts and kilometres of the complete ways, by class and in all.
SELECT coalesce(w.highway, 'all') AS highway, count(*) AS n_roads,
       count(*) FILTER (oneway IN ('yes', 'true', '1', '-1')) AS n_oneway,
       count(*) FILTER (maxspeed <> '') AS n_with_maxspeed, coalesce(sum(metres), 0) / 1000 AS length_km
FROM complete_ways w
LEFT JOIN (SELECT way_id, sum(length_m) AS metres FROM road_segments GROUP BY way_id) USING (way_id)
GROUP BY ROLLUP (w.highway)
