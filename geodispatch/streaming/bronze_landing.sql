-- The rows of the three topics by day.
WITH times AS (
    SELECT 'incident_messages' AS topic, utc(broker_ts) AS stamp FROM incident_messages
    UNION ALL SELECT 'ambulance_gps', utc(received_at) FROM ambulance_gps
    UNION ALL SELECT 'icu_changes', utc(changed_at) FROM icu_changes
)
SELECT topic, stamp::DATE AS landed_on, count(*) AS n_rows, min(stamp) AS first_at, max(stamp) AS last_at
FROM times
GROUP BY topic, landed_on
