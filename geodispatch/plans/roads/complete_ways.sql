-- The drivable ways whose nodes all have a position, with their exported tags.
SELECT way_id, tags['highway'] AS highway, coalesce(tags['name'], 'Unknown Road') AS name,
       coalesce(tags['maxspeed'], '') AS maxspeed, coalesce(tags['oneway'], 'no') AS oneway,
       coalesce(tags['lanes'], '') AS lanes
FROM drivable_ways
WHERE way_id NOT IN (SELECT way_id FROM way_entries WHERE lat IS NULL)
