-- The nodes that drivable ways name.
SELECT node_id, n.lat, n.lon, count(DISTINCT way_id)::INT AS n_ways, count(*)::INT AS n_uses
FROM osm_nodes n JOIN way_entries USING (node_id)
GROUP BY ALL
