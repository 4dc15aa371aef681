-- Each ambulance's nearest road node, against the routes to all hospitals that have a free bed.
WITH starts AS (
    SELECT ambulance_id, node_id, geodesic_m(a.lat, a.lon, n.lat, n.lon) AS snap_m
    FROM ambulance_live_location a JOIN road_nodes n ON a.lat BETWEEN n.lat - 0.01 AND n.lat + 0.01
    WHERE snap_m <= 1000
    QUALIFY row_number() OVER (PARTITION BY ambulance_id ORDER BY snap_m, node_id) = 1
),
options AS (
    SELECT ambulance_id, facility_id, coalesce(c.icu_beds, h.icu_beds) AS free_beds, label
    FROM starts
    JOIN routes_in_traffic USING (node_id)
    JOIN located_hospitals h USING (facility_id)
    LEFT JOIN live_capacity c USING (facility_id)
    WHERE free_beds > 0
)
SELECT ambulance_id, ts AS fix_ts, facility_id, free_beds, label[1] AS duration_sec, label[2] AS distance_meters
FROM ambulance_live_location LEFT JOIN options USING (ambulance_id)
QUALIFY row_number() OVER (PARTITION BY ambulance_id ORDER BY label[1], facility_id) = 1
