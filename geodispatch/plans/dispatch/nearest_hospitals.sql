-- The five nearest hospitals in range, or one row of rank 0.
SELECT i.msg_id, coalesce(near_rank, 0) AS near_rank, facility_id, name, h.lat, h.lon, icu_beds, distance_m
FROM parse_incidents i LEFT JOIN hospitals_by_distance h ON h.msg_id = i.msg_id AND h.near_rank <= 5
