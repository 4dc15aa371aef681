-- Each hospital's [duration, length] label over edges slowed by traffic, relaxing one edge at a time.
WITH RECURSIVE edges AS MATERIALIZED (
    SELECT t.*, length_m FROM traffic_edges t JOIN road_network_build USING (way_id, segment_no, along)
),
best(node_id, facility_id, label) USING KEY (node_id, facility_id) AS (
    SELECT node_id, point_id, [0e0, 0e0] FROM snap_to_road WHERE point_kind = 'hospital' AND node_id IS NOT NULL
    UNION ALL
    SELECT e.src, b.facility_id, min([b.label[1] + e.duration_sec, b.label[2] + e.length_m]) AS offer
    FROM best b
    JOIN edges e ON e.dst = b.node_id AND b.label[1] + e.duration_sec <= 1200
    LEFT JOIN recurring.best known ON known.node_id = e.src AND known.facility_id = b.facility_id
    GROUP BY e.src, b.facility_id, known.label
    HAVING known.label IS NULL OR offer < known.label
)
SELECT * FROM best
