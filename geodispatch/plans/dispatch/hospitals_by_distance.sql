-- All hospitals in range of each message, ranked by distance, with the routing service's figures or -1.
SELECT r.*, h.* EXCLUDE (facility_id),
       row_number() OVER (PARTITION BY r.msg_id ORDER BY r.distance_m, r.facility_id)::INT AS near_rank,
       h.icu_beds >= beds_needed(i.severity) AS adequate,
       if(NOT isnan(t.duration_sec), t.duration_sec, -1) AS duration_sec,
       if(NOT isnan(t.distance_meters), t.distance_meters, -1) AS distance_meters
FROM hospitals_in_radius r
JOIN parse_incidents i ON i.msg_id = r.msg_id
JOIN located_hospitals h ON h.facility_id = r.facility_id
LEFT JOIN travel_times t
    ON t.facility_id = r.facility_id AND t.zone_lat = floor(i.lat * 50) AND t.zone_lon = floor(i.lon * 50)
