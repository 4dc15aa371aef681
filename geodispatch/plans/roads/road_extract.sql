-- All nodes, the drivable ways and the turn restrictions.
SELECT 'node' AS element_type, node_id AS element_id, 0 AS n_refs, cardinality(tags)::INT AS n_tags FROM osm_nodes
UNION ALL
SELECT 'way', way_id, len(node_ids)::INT, cardinality(tags)::INT FROM drivable_ways
UNION ALL
SELECT 'relation', relation_id, len(members)::INT, cardinality(tags)::INT
FROM osm_relations
WHERE tags['type'] = 'restriction'
