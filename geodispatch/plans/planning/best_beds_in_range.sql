-- Each clean incident with the most ICU beds that any hospital in range has; null if none is in range.
WITH reached AS (
    SELECT incident_id, max(icu_beds) AS beds
    FROM silver_incidents i JOIN located_hospitals h ON i.lat BETWEEN h.lat - 0.1 AND h.lat + 0.1
    WHERE geodesic_m(i.lat, i.lon, h.lat, h.lon) <= 10000
    GROUP BY incident_id
)
SELECT incident_id, severity, lat, lon, beds FROM silver_incidents LEFT JOIN reached USING (incident_id)
