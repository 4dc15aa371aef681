-- Each incident against every fix of the hour after it began.
WITH calls AS (SELECT * FROM incident_dedup_stream WHERE start_time IS NOT NULL AND valid_position(lat, lon)),
arrivals AS (
    SELECT incident_id, ambulance_id, ts
    FROM calls c JOIN silver_gps f ON f.lat BETWEEN c.lat - 0.002 AND c.lat + 0.002
    WHERE seconds_between(start_time, ts) BETWEEN 0 AND 3600 AND geodesic_m(c.lat, c.lon, f.lat, f.lon) <= 150
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY ts, ambulance_id) = 1
)
SELECT incident_id, start_time, ambulance_id, ts AS arrived_at, seconds_between(start_time, ts) AS response_sec
FROM calls LEFT JOIN arrivals USING (incident_id)
