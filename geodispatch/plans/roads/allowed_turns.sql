-- All pairs of consecutive edges, less those that a usable restriction forbids.
WITH turns AS MATERIALIZED (
    SELECT a.way_id AS from_way, a.segment_no AS from_segment, a.along AS from_along,
           b.way_id AS to_way, b.segment_no AS to_segment, b.along AS to_along, a.dst AS via_node
    FROM road_network_build a JOIN road_network_build b ON b.src = a.dst
),
stated AS (
    SELECT regexp_extract(tags['restriction'], '^(no|only)_', 1) AS kind,
           [m.ref FOR m IN members IF m.type = 'way' AND m.role = 'from'][1] AS from_way,
           [m.ref FOR m IN members IF m.type = 'node' AND m.role = 'via'][1] AS via_node,
           [m.ref FOR m IN members IF m.type = 'way' AND m.role = 'to'][1] AS to_way
    FROM osm_relations
    WHERE tags['type'] = 'restriction' AND len(members) = 3
),
rules AS (SELECT * FROM stated SEMI JOIN turns USING (from_way, via_node, to_way))
SELECT t.*
FROM turns t LEFT JOIN rules r ON r.from_way = t.from_way AND r.via_node = t.via_node
GROUP BY ALL
HAVING count(*) FILTER (kind = 'no' AND r.to_way = t.to_way) = 0
   AND (count(*) FILTER (kind = 'only') = 0 OR count(*) FILTER (kind = 'only' AND r.to_way = t.to_way) > 0)
