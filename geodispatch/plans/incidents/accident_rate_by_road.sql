-- Each road's length, and the incidents to which it is the nearest road within 50 m.
WITH flat AS (
    SELECT i.incident_id, i.severity, s.way_id,
           ((s.a_lon - i.lon + 540) % 360 - 180) * 111320 * cos(radians(i.lat)) AS x,
           (s.a_lat - i.lat) * 111320 AS y,
           ((s.b_lon - s.a_lon + 540) % 360 - 180) * 111320 * cos(radians(i.lat)) AS dx,
           (s.b_lat - s.a_lat) * 111320 AS dy
    FROM silver_incidents i
    JOIN road_segments s ON i.lat BETWEEN least(s.a_lat, s.b_lat) - 0.0005 AND greatest(s.a_lat, s.b_lat) + 0.0005
),
measured AS (
    SELECT *, if(dx = 0 AND dy = 0, 0, least(1, greatest(0, -(x * dx + y * dy) / (dx * dx + dy * dy)))) AS t,
           sqrt((x + t * dx) ^ 2 + (y + t * dy) ^ 2) AS metres
    FROM flat
),
tied AS (
    SELECT * FROM measured WHERE metres <= 50 QUALIFY metres <= min(metres) OVER (PARTITION BY incident_id) + 1e-3
),
placed AS (SELECT incident_id, severity, min(way_id) AS way_id FROM tied GROUP BY ALL),
roads AS (SELECT way_id, sum(length_m) / 1000 AS length_km FROM road_segments GROUP BY way_id)
SELECT way_id, length_km, count(incident_id) AS n_incidents, count(*) FILTER (severity >= 3) AS n_severe,
       count(incident_id) / nullif(length_km, 0) AS per_km
FROM roads LEFT JOIN placed USING (way_id)
GROUP BY way_id, length_km
