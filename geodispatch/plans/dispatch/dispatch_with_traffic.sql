-- The fastest adequate candidate over edges slowed by traffic.
SELECT i.msg_id, incident_id, h.facility_id, icu_beds AS available_icu_beds,
       if(near_rank > 0, coalesce(label[1], -1), NULL) AS travel_duration_seconds,
       if(near_rank > 0, coalesce(label[2], -1), NULL) AS travel_distance_meters
FROM parse_incidents i
JOIN nearest_hospitals h ON h.msg_id = i.msg_id
JOIN snap_to_road s ON s.point_kind = 'incident' AND s.point_id = i.msg_id
LEFT JOIN routes_in_traffic b ON b.node_id = s.node_id AND b.facility_id = h.facility_id
QUALIFY row_number() OVER (
    PARTITION BY i.msg_id ORDER BY icu_beds < beds_needed(severity), label[1] NULLS LAST, near_rank) = 1
