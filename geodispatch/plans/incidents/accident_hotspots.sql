-- DBSCAN over all pairs of neighbours, passing the least id along chains of core incidents.
WITH RECURSIVE neighbours AS MATERIALIZED (
    SELECT a.incident_id AS a, b.incident_id AS b
    FROM silver_incidents a JOIN silver_incidents b ON b.lat BETWEEN a.lat - 0.002 AND a.lat + 0.002
    WHERE geodesic_m(a.lat, a.lon, b.lat, b.lon) <= 150
),
cores AS MATERIALIZED (SELECT a AS id FROM neighbours GROUP BY a HAVING count(*) >= 10),
spread(id, label) USING KEY (id) AS (
    SELECT id, id FROM cores
    UNION ALL
    SELECT n.b, min(s.label)
    FROM spread s JOIN neighbours n ON n.a = s.id JOIN recurring.spread known ON known.id = n.b
    WHERE s.label < known.label
    GROUP BY n.b
)
SELECT n.a AS incident_id, count(*) >= 10 AS is_core, min(s.label) AS hotspot_id
FROM neighbours n LEFT JOIN spread s ON s.id = n.b
GROUP BY n.a
