-- The nodes at either end of a segment.
SELECT a_id AS node_id, a_lat AS lat, a_lon AS lon FROM road_segments
UNION
SELECT b_id, b_lat, b_lon FROM road_segments
