-- The first message of each incident id.
SELECT incident_id, msg_id, broker_ts, severity, start_time, lat, lon
FROM parse_incidents
WHERE incident_id <> ''
QUALIFY msg_id = min(msg_id) OVER (PARTITION BY incident_id)
