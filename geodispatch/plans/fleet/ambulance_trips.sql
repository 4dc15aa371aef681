-- The steps of each trip, summed up.
SELECT ambulance_id, trip_no, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS n_fixes,
       count(*) FILTER (seconds <= 300 AND metres > 60 * seconds) AS n_jumps,
       coalesce(sum(metres) FILTER (seconds <= 300 AND metres <= 60 * seconds), 0) AS distance_m
FROM track_steps
GROUP BY ambulance_id, trip_no
