-- The first decision of each incident for each hospital.
SELECT incident_id, facility_id, msg_id, severity, incident_description, kafka_timestamp AS alerted_at,
       if(travel_duration_seconds >= 0, kafka_timestamp + to_seconds(ceil(travel_duration_seconds)), NULL) AS eta
FROM dispatch_stream
WHERE facility_id IS NOT NULL AND incident_id <> ''
QUALIFY msg_id = min(msg_id) OVER (PARTITION BY incident_id, facility_id)
