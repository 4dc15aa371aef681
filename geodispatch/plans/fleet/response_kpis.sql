-- Latest decisions and crew reports by the hour in which the incident began.
WITH incidents AS (
    SELECT d.*, max(closed_at) AS closed, min(seconds_between(incident_start_time, on_scene_at)) AS waited
    FROM decision_history d LEFT JOIN incident_closures c ON c.incident_id = d.incident_id
    WHERE incident_start_time IS NOT NULL
    GROUP BY ALL
)
SELECT date_trunc('hour', incident_start_time) AS hour_start, count(*) AS n_incidents,
       count(*) - count(facility_id) AS n_unmatched, count(*) - count(closed) AS n_open,
       avg(travel_duration_seconds) FILTER (travel_duration_seconds >= 0) AS avg_travel_sec,
       count(*) FILTER (waited >= 0) AS n_responses, avg(waited) FILTER (waited >= 0) AS avg_response_sec,
       (list(waited ORDER BY waited) FILTER (waited >= 0))[(9 * n_responses + 9) // 10] AS p90_response_sec
FROM incidents
GROUP BY hour_start
