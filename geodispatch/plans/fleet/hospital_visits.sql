-- Runs of fixes at one hospital within one trip, found by the difference of two row numbers.
WITH nearest AS (
    SELECT ambulance_id, ts, facility_id, geodesic_m(f.lat, f.lon, y, x) AS away
    FROM silver_gps f JOIN hospitals ON f.lat BETWEEN y - 0.002 AND y + 0.002
    WHERE valid_position(y, x) AND away <= 200
    QUALIFY row_number() OVER (PARTITION BY ambulance_id, ts ORDER BY away, facility_id) = 1
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY ambulance_id ORDER BY ts)
            - row_number() OVER (PARTITION BY ambulance_id, facility_id ORDER BY ts) AS run
    FROM track_steps LEFT JOIN nearest USING (ambulance_id, ts)
)
SELECT ambulance_id, min(ts) AS arrived_at, facility_id, max(ts) AS left_at,
       seconds_between(arrived_at, left_at) AS dwell_sec, count(*) AS n_fixes
FROM runs
WHERE facility_id IS NOT NULL
GROUP BY ambulance_id, facility_id, trip_no, run
HAVING dwell_sec >= 120
