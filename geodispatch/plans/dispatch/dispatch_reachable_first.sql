-- The fastest adequate candidate, else the fastest, with the unrouted last.
SELECT i.msg_id, incident_id, facility_id, icu_beds AS available_icu_beds,
       duration_sec AS travel_duration_seconds, distance_meters AS travel_distance_meters,
       beds_needed(severity) AS required_beds,
       CASE adequate WHEN true THEN 'qualified' WHEN false THEN 'fallback' ELSE 'none' END AS outcome
FROM parse_incidents i LEFT JOIN hospitals_by_distance h ON h.msg_id = i.msg_id AND near_rank <= 5
QUALIFY row_number() OVER (
    PARTITION BY i.msg_id ORDER BY adequate DESC, if(duration_sec >= 0, duration_sec, NULL) NULLS LAST, near_rank) = 1
