-- Every message against every hospital at about its latitude.
SELECT msg_id, facility_id, geodesic_m(i.lat, i.lon, h.lat, h.lon) AS distance_m
FROM parse_incidents i JOIN located_hospitals h ON i.lat BETWEEN h.lat - 0.1 AND h.lat + 0.1
WHERE valid_position(i.lat, i.lon) AND distance_m <= 10000
