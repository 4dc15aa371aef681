-- Each two consecutive, different nodes of a complete way.
SELECT w.*, a.place AS segment_no, a.node_id AS a_id, b.node_id AS b_id,
       a.lat AS a_lat, a.lon AS a_lon, b.lat AS b_lat, b.lon AS b_lon,
       geodesic_m(a.lat, a.lon, b.lat, b.lon) AS length_m
FROM complete_ways w
JOIN way_entries a ON a.way_id = w.way_id
JOIN way_entries b ON b.way_id = a.way_id AND b.place = a.place + 1 AND b.node_id <> a.node_id
