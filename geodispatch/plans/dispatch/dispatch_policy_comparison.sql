-- Each policy's targets against the nearest hospitals.
WITH targets AS (
    SELECT 'nearest' AS policy, msg_id, facility_id FROM nearest_hospitals WHERE near_rank = 1
    UNION ALL SELECT 'standard', msg_id, facility_id FROM dispatch_stream
    UNION ALL SELECT 'reachable_first', msg_id, facility_id FROM dispatch_reachable_first
    UNION ALL SELECT 'weighted', msg_id, facility_id FROM dispatch_weighted_score
)
SELECT policy, count(near_rank) AS n_matched, count(*) FILTER (adequate) AS n_adequate,
       count(*) FILTER (near_rank > 1) AS n_not_nearest, count(*) FILTER (duration_sec >= 0) AS n_routed,
       avg(duration_sec) FILTER (duration_sec >= 0) AS avg_duration_sec
FROM (VALUES ('nearest'), ('standard'), ('reachable_first'), ('weighted')) policies(policy)
LEFT JOIN (targets JOIN hospitals_by_distance USING (msg_id, facility_id)) USING (policy)
GROUP BY policy
