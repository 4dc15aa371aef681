-- Each edge under its way's latest usable reading.
SELECT e.way_id, segment_no, along, src, dst, coalesce(r.factor, 1) AS factor, utc(r.observed_at) AS observed_at,
       e.duration_sec * coalesce(r.factor, 1) AS duration_sec
FROM road_network_build e LEFT JOIN traffic_readings r ON r.way_id = e.way_id AND isfinite(r.factor) AND r.factor > 0
QUALIFY row_number() OVER (PARTITION BY e.way_id, segment_no, along ORDER BY r.observed_at DESC, r.factor DESC) = 1
