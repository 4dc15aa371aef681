-- Each clean fix with the time and distance from the one before it, and the number of its trip.
WITH paired AS (
    SELECT *, lag(ts) OVER track AS last_ts, lag(lat) OVER track AS last_lat, lag(lon) OVER track AS last_lon
    FROM silver_gps
    WINDOW track AS (PARTITION BY ambulance_id ORDER BY ts)
)
SELECT ambulance_id, ts, lat, lon, seconds_between(last_ts, ts) AS seconds,
       if(last_ts IS NULL, NULL, geodesic_m(last_lat, last_lon, lat, lon)) AS metres,
       1 + count(*) FILTER (seconds > 300) OVER (PARTITION BY ambulance_id ORDER BY ts)::INT AS trip_no
FROM paired
