-- The candidates by ascending duration, with zero last.
SELECT msg_id, facility_id, near_rank, duration_sec, distance_meters,
       row_number() OVER (PARTITION BY msg_id ORDER BY nullif(duration_sec, 0) NULLS LAST, near_rank)::INT
           AS travel_rank
FROM hospitals_by_distance
WHERE near_rank <= 5
