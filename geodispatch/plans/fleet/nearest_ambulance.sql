-- Every ambulance's latest fresh fix at every incident's start.
WITH positions AS (
    SELECT *, lead(ts, 1, 'infinity') OVER (PARTITION BY ambulance_id ORDER BY ts) AS next_ts FROM silver_gps
),
nearest AS (
    SELECT incident_id, count(*) OVER (PARTITION BY incident_id)::INT AS n, ambulance_id, ts AS fix_ts,
           geodesic_m(i.lat, i.lon, p.lat, p.lon) AS distance_m
    FROM incident_dedup_stream i JOIN positions p ON ts BETWEEN start_time - INTERVAL 1800 SECONDS AND start_time
    WHERE valid_position(i.lat, i.lon) AND next_ts > start_time AND distance_m <= 10000
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY distance_m, ambulance_id) = 1
)
SELECT incident_id, coalesce(n, 0) AS n_in_range, ambulance_id, fix_ts, distance_m
FROM incident_dedup_stream LEFT JOIN nearest USING (incident_id)
