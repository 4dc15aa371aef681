-- The rows that each table of the live warehouse should have.
SELECT 'bronze' AS layer, 'incident_messages' AS table_name, count(*) AS n_rows FROM incident_messages
UNION ALL SELECT 'bronze', 'ambulance_gps', count(*) FROM ambulance_gps
UNION ALL SELECT 'bronze', 'icu_changes', count(*) FROM icu_changes
UNION ALL SELECT 'bronze', 'incident_closures', count(*) FROM incident_closures
UNION ALL SELECT 'silver', 'parse_incidents', count(*) FROM parse_incidents
UNION ALL SELECT 'silver', 'silver_gps', count(*) FROM silver_gps
UNION ALL SELECT 'silver', 'silver_icu_changes', count(DISTINCT lsn) FROM icu_changes
UNION ALL SELECT 'silver', 'silver_closures', count(*) FROM (SELECT DISTINCT * FROM incident_closures WHERE incident_id != '')
UNION ALL SELECT 'gold', 'active_incidents', count(*) FROM active_incidents
UNION ALL SELECT 'gold', 'live_capacity', count(*) FROM live_capacity
UNION ALL SELECT 'gold', 'ambulance_live_location', count(*) FROM ambulance_live_location
UNION ALL SELECT 'gold', 'dispatch_stream', count(*) FROM dispatch_stream
