-- Each restriction's first flaw: in its kind, in its members, or in the edges that they name.
WITH stated AS (
    SELECT relation_id, tags['restriction'] AS restriction, len(members) AS n_members,
           [m.ref FOR m IN members IF m.type = 'way' AND m.role = 'from'][1] AS from_way,
           [m.ref FOR m IN members IF m.type = 'node' AND m.role = 'via'][1] AS via_node,
           [m.ref FOR m IN members IF m.type = 'way' AND m.role = 'to'][1] AS to_way
    FROM osm_relations
    WHERE tags['type'] = 'restriction'
)
SELECT relation_id, restriction,
       CASE WHEN NOT coalesce(regexp_matches(restriction, '^(no|only)_'), false) THEN 'unknown_kind'
            WHEN n_members <> 3 OR from_way IS NULL OR via_node IS NULL OR to_way IS NULL THEN 'not_way_node_way'
            WHEN NOT EXISTS (SELECT 1 FROM road_network_build WHERE way_id = from_way AND dst = via_node)
                THEN 'no_approach'
            WHEN NOT EXISTS (SELECT 1 FROM road_network_build WHERE way_id = to_way AND src = via_node) THEN 'no_exit'
            ELSE 'applied' END AS verdict
FROM stated
