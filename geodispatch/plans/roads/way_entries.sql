-- Every entry of every drivable way, with its node's position if that is valid.
SELECT way_id, place::INT AS place, e.node_id, lat, lon
FROM (SELECT way_id, unnest(node_ids) AS node_id, generate_subscripts(node_ids, 1) - 1 AS place FROM drivable_ways) e
LEFT JOIN osm_nodes n ON n.node_id = e.node_id AND valid_position(lat, lon)
