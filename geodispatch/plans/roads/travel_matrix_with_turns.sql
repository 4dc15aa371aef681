-- The same search with a label on every edge, passed backwards over the allowed turns.
WITH RECURSIVE entrances AS (
    SELECT node_id, point_id AS facility_id FROM snap_to_road WHERE point_kind = 'hospital' AND node_id IS NOT NULL
),
edges AS MATERIALIZED (SELECT row_number() OVER () AS edge, * FROM road_network_build),
turns AS MATERIALIZED (
    SELECT a.edge, b.edge AS next_edge, a.duration_sec, a.length_m
    FROM allowed_turns
    JOIN edges a ON a.way_id = from_way AND a.segment_no = from_segment AND a.along = from_along
    JOIN edges b ON b.way_id = to_way AND b.segment_no = to_segment AND b.along = to_along
),
best(edge, facility_id, label) USING KEY (edge, facility_id) AS (
    SELECT edge, facility_id, [duration_sec, length_m] FROM edges JOIN entrances ON dst = node_id
    WHERE duration_sec <= 1200
    UNION ALL
    SELECT t.edge, b.facility_id, min([b.label[1] + t.duration_sec, b.label[2] + t.length_m]) AS offer
    FROM best b
    JOIN turns t ON t.next_edge = b.edge AND b.label[1] + t.duration_sec <= 1200
    LEFT JOIN recurring.best known ON known.edge = t.edge AND known.facility_id = b.facility_id
    GROUP BY t.edge, b.facility_id, known.label
    HAVING known.label IS NULL OR offer < known.label
)
SELECT node_id, facility_id, min(label)[1] AS duration_sec, min(label)[2] AS distance_meters
FROM (
    SELECT src AS node_id, facility_id, label FROM best JOIN edges USING (edge)
    UNION ALL
    SELECT *, [0e0, 0e0] FROM entrances
)
GROUP BY node_id, facility_id
