-- The last message of each incident that no report closes.
SELECT incident_id, msg_id, severity, start_time, lat, lon
FROM parse_incidents ANTI JOIN (SELECT * FROM incident_closures WHERE closed_at IS NOT NULL) USING (incident_id)
WHERE incident_id <> ''
QUALIFY msg_id = max(msg_id) OVER (PARTITION BY incident_id)
