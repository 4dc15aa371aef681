-- The best accepted record of each incident, from the topic or else from the archive.
WITH records AS (
    SELECT incident_id, 'stream' AS origin, msg_id, severity, start_time, lat, lon, description FROM parse_incidents
    UNION ALL
    SELECT id, 'archive', NULL, severity, clock_time(start_time), start_lat, start_lng, description FROM accidents
),
accepted AS (
    SELECT * REPLACE (if(severity BETWEEN 1 AND 4, severity, NULL) AS severity, nullif(description, '') AS description)
    FROM records
    WHERE incident_id <> '' AND start_time IS NOT NULL AND valid_position(lat, lon)
)
SELECT * EXCLUDE (msg_id), count(*) OVER (PARTITION BY incident_id) AS n_records
FROM accepted
QUALIFY row_number() OVER (
    PARTITION BY incident_id
    ORDER BY msg_id DESC NULLS LAST, severity DESC NULLS LAST, start_time, lat, lon, description NULLS LAST) = 1
