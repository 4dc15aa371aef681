-- The rows that each table of the warehouse should have.
SELECT 'bronze' AS layer, 'hospitals' AS table_name, count(*) AS n_rows FROM hospitals
UNION ALL SELECT 'bronze', 'providers', count(*) FROM providers
UNION ALL SELECT 'bronze', 'osm_nodes', count(*) FROM osm_nodes
UNION ALL SELECT 'bronze', 'osm_ways', count(*) FROM osm_ways
UNION ALL SELECT 'bronze', 'osm_relations', count(*) FROM osm_relations
UNION ALL SELECT 'silver', 'hospital_icu_estimate', count(*) FROM prepared_hospitals
UNION ALL SELECT 'silver', 'silver_providers', count(*) FROM silver_providers
UNION ALL SELECT 'silver', 'road_extract', count(*) FROM road_extract
UNION ALL SELECT 'gold', 'hospital_registry', count(*) FROM hospital_registry
UNION ALL SELECT 'gold', 'road_network_build', count(*) FROM road_network_build
