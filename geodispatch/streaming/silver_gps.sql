-- The first usable reading received for each ambulance and instant.
SELECT ambulance_id, utc(g.ts) AS ts, seq, lat, lon, utc(g.received_at) AS received_at
FROM ambulance_gps g
WHERE ambulance_id IS NOT NULL AND g.ts IS NOT NULL AND valid_position(lat, lon)
QUALIFY row_number() OVER (PARTITION BY ambulance_id, g.ts ORDER BY g.received_at, seq NULLS LAST, lat, lon) = 1
