-- The standard choice, on each candidate's last change in the log that was committed by the time of the call.
WITH informed AS (
    SELECT c.*, if(op = 'd', NULL, after_row.icu_beds) AS reported,
           if(reported IS NULL, h.icu_beds, greatest(reported, 0)) AS beds,
           if(reported IS NULL, 'estimate', 'live') AS bed_source
    FROM candidate_travel c
    JOIN incident_messages m ON m.msg_id = c.msg_id
    JOIN located_hospitals h ON h.facility_id = c.facility_id
    LEFT JOIN icu_changes e ON e.facility_id = c.facility_id AND e.changed_at <= m.broker_ts
    QUALIFY row_number() OVER (PARTITION BY c.msg_id, c.facility_id ORDER BY lsn DESC) = 1
)
SELECT msg_id, incident_id, facility_id, beds AS available_icu_beds, duration_sec AS travel_duration_seconds,
       distance_meters AS travel_distance_meters, bed_source
FROM parse_incidents LEFT JOIN informed USING (msg_id)
QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY beds < beds_needed(severity), travel_rank) = 1
