-- Every message and hospital against every road node at about its latitude.
WITH points AS (
    SELECT 'incident' AS point_kind, msg_id AS point_id, lat, lon FROM parse_incidents
    UNION ALL
    SELECT 'hospital', facility_id, y, x FROM prepared_hospitals
),
nearest AS (
    SELECT point_kind, point_id, node_id, geodesic_m(p.lat, p.lon, n.lat, n.lon) AS snap_m
    FROM points p JOIN road_nodes n ON p.lat BETWEEN n.lat - 0.01 AND n.lat + 0.01
    WHERE valid_position(p.lat, p.lon) AND snap_m <= 1000
    QUALIFY row_number() OVER (PARTITION BY point_kind, point_id ORDER BY snap_m, node_id) = 1
)
SELECT point_kind, point_id, node_id, snap_m FROM points LEFT JOIN nearest USING (point_kind, point_id)
