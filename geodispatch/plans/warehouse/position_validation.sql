-- Every located row's verdict, counted.
WITH positions AS (
    SELECT 'incident_messages' AS table_name, lat, lon FROM parse_incidents
    UNION ALL SELECT 'accidents', start_lat, start_lng FROM accidents
    UNION ALL SELECT 'ambulance_gps', lat, lon FROM ambulance_gps
    UNION ALL SELECT 'hospitals', y, x FROM hospitals
)
SELECT table_name,
       CASE WHEN coalesce(isnan(lat) OR isnan(lon), true) THEN 'missing' WHEN abs(lat) > 90 THEN 'bad_latitude'
            WHEN abs(lon) > 180 THEN 'bad_longitude' ELSE 'valid' END AS verdict,
       count(*) AS n_rows
FROM positions
GROUP BY table_name, verdict
