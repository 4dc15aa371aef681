-- Each job against the latest end of all the ambulance's earlier jobs.
WITH jobs AS (
    SELECT ambulance_id, msg_id, start_time, max(utc(closed_at)) AS ended
    FROM incident_closures JOIN incident_dedup_stream USING (incident_id)
    WHERE ambulance_id IS NOT NULL
    GROUP BY ambulance_id, msg_id, start_time
    HAVING ended >= start_time
),
queued AS (
    SELECT *, greatest(start_time, max(ended) OVER earlier) AS taken_up
    FROM jobs
    WINDOW earlier AS (
        PARTITION BY ambulance_id ORDER BY start_time, msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT ambulance_id, start_time::DATE AS service_date, count(*) AS n_jobs,
       count(*) FILTER (taken_up > start_time) AS n_overlapping,
       sum(greatest(seconds_between(taken_up, ended), 0)) AS busy_sec
FROM queued
GROUP BY ALL
