-- Each road node's two fastest hospitals.
WITH ranked AS (
    SELECT node_id, count(facility_id)::INT AS n_hospitals,
           list(facility_id ORDER BY duration_sec, facility_id) AS ids,
           list(duration_sec ORDER BY duration_sec) AS times
    FROM road_nodes LEFT JOIN travel_matrix USING (node_id)
    GROUP BY node_id
)
SELECT node_id, n_hospitals, ids[1] AS facility_id, times[1] AS duration_sec,
       ids[2] AS backup_facility_id, times[2] AS backup_duration_sec
FROM ranked
