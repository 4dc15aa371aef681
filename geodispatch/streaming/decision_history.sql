-- Each incident's last decision, with counts over all of them.
SELECT incident_id, msg_id, severity, incident_start_time, facility_id, travel_duration_seconds,
       count(*) OVER incident AS n_decisions, count(DISTINCT facility_id) OVER incident AS n_hospitals
FROM dispatch_stream
WHERE incident_id <> ''
WINDOW incident AS (PARTITION BY incident_id)
QUALIFY msg_id = max(msg_id) OVER incident
