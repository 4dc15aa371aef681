-- For each message, the fastest adequate candidate over allowed turns, else the fastest.
SELECT i.msg_id, incident_id, h.facility_id, icu_beds AS available_icu_beds,
       if(near_rank > 0, coalesce(duration_sec, -1), NULL) AS travel_duration_seconds,
       if(near_rank > 0, coalesce(distance_meters, -1), NULL) AS travel_distance_meters
FROM parse_incidents i
JOIN nearest_hospitals h ON h.msg_id = i.msg_id
JOIN snap_to_road s ON s.point_kind = 'incident' AND s.point_id = i.msg_id
LEFT JOIN travel_matrix_with_turns m ON m.node_id = s.node_id AND m.facility_id = h.facility_id
QUALIFY row_number() OVER (
    PARTITION BY i.msg_id ORDER BY icu_beds < beds_needed(severity), duration_sec NULLS LAST, near_rank) = 1
