-- The drivable ways with a node that has no position.
SELECT way_id, tags['highway'] AS highway, len(node_ids)::INT AS n_refs, count(*)::INT AS n_unresolved,
       first(node_id ORDER BY place) AS first_node_id
FROM drivable_ways JOIN way_entries USING (way_id)
WHERE lat IS NULL
GROUP BY ALL
