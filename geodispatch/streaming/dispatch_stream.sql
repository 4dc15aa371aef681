-- For each message, the first candidate in travel order that has the beds, else the first.
SELECT i.msg_id, incident_id, severity, start_time AS incident_start_time, i.lat AS incident_lat, i.lon AS incident_lon,
       description AS incident_description, broker_ts AS kafka_timestamp, c.facility_id,
       name AS target_hospital_name, h.lat AS target_hospital_lat, h.lon AS target_hospital_lon,
       icu_beds AS available_icu_beds, duration_sec AS travel_duration_seconds,
       distance_meters AS travel_distance_meters
FROM parse_incidents i
LEFT JOIN candidate_travel c ON c.msg_id = i.msg_id
LEFT JOIN located_hospitals h ON h.facility_id = c.facility_id
QUALIFY row_number() OVER (PARTITION BY i.msg_id ORDER BY icu_beds < beds_needed(severity), travel_rank) = 1
