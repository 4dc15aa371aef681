-- The least node id passed along segments, both ways, until nothing changes.
WITH RECURSIVE links AS MATERIALIZED (
    SELECT a_id AS a, b_id AS b FROM road_segments UNION SELECT b_id, a_id FROM road_segments
),
spread(node_id, island_id) USING KEY (node_id) AS (
    SELECT node_id, node_id FROM road_nodes
    UNION ALL
    SELECT l.b, min(s.island_id)
    FROM spread s JOIN links l ON l.a = s.node_id JOIN recurring.spread known ON known.node_id = l.b
    WHERE s.island_id < known.island_id
    GROUP BY l.b
)
SELECT *, count(*) OVER (PARTITION BY island_id) AS n_nodes FROM spread
