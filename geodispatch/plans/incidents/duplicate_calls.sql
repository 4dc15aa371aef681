-- Each incident against all that began up to ten minutes before it within 200 m.
WITH calls AS (SELECT * FROM incident_dedup_stream WHERE start_time IS NOT NULL AND valid_position(lat, lon))
SELECT a.incident_id,
       count(*) OVER (PARTITION BY a.incident_id) AS n_forerunners,
       b.incident_id AS first_incident_id,
       seconds_between(b.start_time, a.start_time) AS gap_sec,
       geodesic_m(a.lat, a.lon, b.lat, b.lon) AS distance_m
FROM calls a JOIN calls b ON b.start_time BETWEEN a.start_time - INTERVAL 600 SECONDS AND a.start_time
WHERE (b.start_time < a.start_time OR b.msg_id < a.msg_id) AND distance_m <= 200
QUALIFY row_number() OVER (PARTITION BY a.incident_id ORDER BY b.start_time, b.msg_id) = 1
