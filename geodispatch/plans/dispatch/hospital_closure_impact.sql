-- Each message decided again among the five nearest hospitals other than its target.
WITH again AS (
    SELECT d.*, h.adequate, h.duration_sec, travel_duration_seconds >= 0 AND h.duration_sec >= 0 AS compared
    FROM dispatch_reachable_first d
    LEFT JOIN hospitals_by_distance h ON h.msg_id = d.msg_id AND h.facility_id <> d.facility_id AND near_rank <= 6
    WHERE d.facility_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY d.msg_id
        ORDER BY adequate DESC, if(duration_sec >= 0, duration_sec, NULL) NULLS LAST, near_rank) = 1
)
SELECT facility_id, count(*) AS n_messages, count(*) FILTER (adequate IS NULL) AS n_stranded,
       count(*) FILTER (outcome = 'qualified' AND NOT adequate) AS n_downgraded,
       count(*) FILTER (compared) AS n_compared,
       avg(travel_duration_seconds) FILTER (compared) AS avg_before_sec,
       avg(duration_sec) FILTER (compared) AS avg_after_sec
FROM again
GROUP BY facility_id
