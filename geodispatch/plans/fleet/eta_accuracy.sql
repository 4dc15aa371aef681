-- Every fix of each incident's reported ambulance, against its scene and its hospital.
WITH reports AS (
    SELECT incident_id, ambulance_id, facility_id, utc(closed_at) AS closed
    FROM incident_closures
    WHERE ambulance_id IS NOT NULL AND facility_id IS NOT NULL AND closed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY closed_at DESC, ambulance_id, facility_id) = 1
),
seen AS (
    SELECT r.*, i.lat, i.lon, g.ts, geodesic_m(g.lat, g.lon, i.lat, i.lon) <= 150 AS at_scene,
           geodesic_m(g.lat, g.lon, h.y, h.x) <= 200 AS at_hospital
    FROM reports r
    JOIN (SELECT * FROM incident_dedup_stream WHERE valid_position(lat, lon)) i ON i.incident_id = r.incident_id
    JOIN (SELECT * FROM hospitals WHERE valid_position(y, x)) h ON h.facility_id = r.facility_id
    JOIN silver_gps g ON g.ambulance_id = r.ambulance_id AND g.ts BETWEEN i.start_time AND r.closed
),
driven AS (
    SELECT b.*, a.ts AS left_scene_at
    FROM seen a JOIN seen b ON a.incident_id = b.incident_id AND a.ts < b.ts
    WHERE a.at_scene AND b.at_hospital AND NOT b.at_scene
    QUALIFY row_number() OVER (PARTITION BY a.incident_id ORDER BY b.ts, a.ts DESC) = 1
)
SELECT incident_id, ambulance_id, d.facility_id, left_scene_at, ts AS arrived_at,
       seconds_between(left_scene_at, ts) AS actual_sec, duration_sec AS predicted_sec,
       actual_sec - predicted_sec AS error_sec
FROM driven d
LEFT JOIN travel_times t
    ON t.facility_id = d.facility_id AND zone_lat = floor(lat * 50) AND zone_lon = floor(lon * 50)
    AND isfinite(duration_sec) AND duration_sec >= 0
