-- The nearest adequate candidate, else the nearest.
SELECT i.msg_id, incident_id, facility_id, icu_beds AS available_icu_beds,
       if(near_rank > 0, -1e0, NULL) AS travel_duration_seconds,
       if(near_rank > 0, -1e0, NULL) AS travel_distance_meters,
       beds_needed(severity) AS required_beds,
       CASE adequate WHEN true THEN 'qualified' WHEN false THEN 'fallback' ELSE 'none' END AS outcome
FROM parse_incidents i LEFT JOIN hospitals_by_distance h ON h.msg_id = i.msg_id AND near_rank <= 5
QUALIFY row_number() OVER (PARTITION BY i.msg_id ORDER BY adequate DESC, near_rank) = 1
