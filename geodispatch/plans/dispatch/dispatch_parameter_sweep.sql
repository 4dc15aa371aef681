-- Every accident decided anew under every setting.
WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS n, * FROM accidents),
ranked AS (
    SELECT n, icu_beds >= beds_needed(severity) AS adequate, geodesic_m(start_lat, start_lng, lat, lon) AS metres,
           row_number() OVER (PARTITION BY n ORDER BY metres, facility_id) AS near_rank
    FROM numbered JOIN located_hospitals ON start_lat BETWEEN lat - 0.2 AND lat + 0.2
    WHERE valid_position(start_lat, start_lng) AND metres <= 20000
),
settings AS (SELECT * FROM unnest([5000, 10000, 20000]) r(radius_m), unnest([1, 3, 5, 10]) k(max_candidates)),
outcomes AS (
    SELECT radius_m, max_candidates, n, bool_or(adequate AND near_rank <= max_candidates) AS qualified,
           bool_or(adequate) AS in_reach
    FROM settings LEFT JOIN ranked ON metres <= radius_m
    GROUP BY ALL
)
SELECT radius_m, max_candidates, (SELECT count(*) FROM numbered) - count(n) AS n_none,
       count(*) FILTER (qualified) AS n_qualified, count(*) FILTER (NOT qualified) AS n_fallback,
       count(*) FILTER (in_reach AND NOT qualified) AS n_cut_off
FROM outcomes
GROUP BY radius_m, max_candidates
