-- The speeds of short, moving steps, by the road nearest to where they end.
WITH flat AS (
    SELECT ambulance_id, ts, metres / seconds * 3.6e0 AS kmh, way_id,
           ((a_lon - lon + 540) % 360 - 180) * 111320 * cos(radians(lat)) AS x,
           (a_lat - lat) * 111320 AS y,
           ((b_lon - a_lon + 540) % 360 - 180) * 111320 * cos(radians(lat)) AS dx,
           (b_lat - a_lat) * 111320 AS dy
    FROM track_steps JOIN road_segments ON lat BETWEEN least(a_lat, b_lat) - 0.0005 AND greatest(a_lat, b_lat) + 0.0005
    WHERE seconds <= 30 AND metres / seconds BETWEEN 1 AND 60
),
measured AS (
    SELECT *, if(dx = 0 AND dy = 0, 0, least(1, greatest(0, -(x * dx + y * dy) / (dx * dx + dy * dy)))) AS t,
           sqrt((x + t * dx) ^ 2 + (y + t * dy) ^ 2) AS away
    FROM flat
),
tied AS (SELECT * FROM measured WHERE away <= 50 QUALIFY away <= min(away) OVER (PARTITION BY ambulance_id, ts) + 1e-3),
placed AS (SELECT ambulance_id, ts, kmh, min(way_id) AS way_id FROM tied GROUP BY ALL)
SELECT way_id, count(*) AS n_steps, count(DISTINCT ambulance_id) AS n_ambulances, avg(kmh) AS mean_kmh,
       median(kmh) AS median_kmh
FROM placed
GROUP BY way_id
