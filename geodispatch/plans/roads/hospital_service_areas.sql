-- The travel matrix by hospital and hundredth-of-a-degree tile.
SELECT facility_id, floor(lat * 100)::INT AS cell_lat, floor(lon * 100)::INT AS cell_lon, count(*) AS n_nodes,
       min(duration_sec) AS min_duration_sec,
       CASE WHEN min_duration_sec <= 300 THEN 5 WHEN min_duration_sec <= 600 THEN 10
            WHEN min_duration_sec <= 900 THEN 15 ELSE 20 END AS band_minutes
FROM travel_matrix JOIN road_nodes USING (node_id)
GROUP BY facility_id, cell_lat, cell_lon
