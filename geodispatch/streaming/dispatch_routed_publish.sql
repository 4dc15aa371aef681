-- Each routed decision with its incident's fields and its target's, and the names of those that are not null.
WITH fields AS (
    SELECT d.msg_id, d.incident_id, severity, date_trunc('millisecond', start_time) AS incident_start_time,
           i.lat AS incident_lat, i.lon AS incident_lon, description AS incident_description,
           date_trunc('millisecond', broker_ts) AS kafka_timestamp, name AS target_hospital_name,
           h.lat AS target_hospital_lat, h.lon AS target_hospital_lon, available_icu_beds, travel_duration_seconds,
           travel_distance_meters
    FROM dispatch_routed d
    JOIN parse_incidents i ON i.msg_id = d.msg_id
    LEFT JOIN located_hospitals h ON h.facility_id = d.facility_id
)
SELECT msg_id, incident_id AS message_key,
       array_to_string(list_filter(json_keys(to_json(f))[2:], lambda k: json_type(to_json(f), k) != 'NULL'), ',')
           AS field_names,
       * EXCLUDE (msg_id)
FROM fields f
