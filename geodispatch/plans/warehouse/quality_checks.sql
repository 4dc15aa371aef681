-- The rows that fail each check.
WITH declared(table_name, checks) AS (VALUES
    ('accidents', ['id not_null', 'id unique', 'severity range']),
    ('ambulance_gps', ['ts not_null', 'lat range', 'lon range']),
    ('hospitals', ['name not_null', 'facility_id unique', 'beds range']),
    ('providers', ['facility_id not_null', 'facility_id reference']),
    ('icu_changes', ['lsn unique', 'facility_id reference']),
    ('traffic_readings', ['factor range', 'way_id reference'])
)
SELECT table_name, split_part(name, ' ', 1) AS column_name, split_part(name, ' ', 2) AS check_kind,
       count(failed) AS n_rows, count(*) FILTER (list_contains(failed, name)) AS n_failed
FROM (SELECT table_name, unnest(checks) AS name FROM declared) LEFT JOIN checked_rows USING (table_name)
GROUP BY table_name, name
