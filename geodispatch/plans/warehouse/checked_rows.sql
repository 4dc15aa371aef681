-- Every row of the tested raw tables, with the list of the checks that it fails.
SELECT 'accidents' AS table_name, [
    if(id IS NULL, 'id not_null', NULL),
    if(count(id) OVER (PARTITION BY id) > 1, 'id unique', NULL),
    if(severity NOT BETWEEN 1 AND 4, 'severity range', NULL)] AS failed
FROM accidents
UNION ALL
SELECT 'ambulance_gps', [
    if(ts IS NULL, 'ts not_null', NULL), if(abs(lat) > 90, 'lat range', NULL), if(abs(lon) > 180, 'lon range', NULL)]
FROM ambulance_gps
UNION ALL
SELECT 'hospitals', [
    if(name IS NULL, 'name not_null', NULL),
    if(count(facility_id) OVER (PARTITION BY facility_id) > 1, 'facility_id unique', NULL),
    if(beds <= 0 OR isnan(beds), 'beds range', NULL)]
FROM hospitals
UNION ALL
SELECT 'providers', [
    if(facility_id IS NULL, 'facility_id not_null', NULL),
    if(facility_id IS NOT NULL AND facility_id NOT IN (SELECT facility_id FROM hospitals),
       'facility_id reference', NULL)]
FROM providers
UNION ALL
SELECT 'icu_changes', [
    if(count(lsn) OVER (PARTITION BY lsn) > 1, 'lsn unique', NULL),
    if(facility_id NOT IN (SELECT facility_id FROM hospitals), 'facility_id reference', NULL)]
FROM icu_changes
UNION ALL
SELECT 'traffic_readings', [
    if(factor <= 0 OR isnan(factor), 'factor range', NULL),
    if(way_id NOT IN (SELECT way_id FROM osm_ways), 'way_id reference', NULL)]
FROM traffic_readings
