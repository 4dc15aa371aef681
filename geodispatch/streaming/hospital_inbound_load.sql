-- Each decision counted in the four hour-long windows that hold it.
SELECT facility_id, time_bucket(INTERVAL 15 MINUTES, kafka_timestamp) - to_minutes(back) AS window_start,
       count(*) AS n_decisions, count(DISTINCT nullif(incident_id, '')) AS n_incidents, available_icu_beds AS icu_beds,
       n_incidents > available_icu_beds AS overloaded
FROM dispatch_stream, unnest([0, 15, 30, 45]) quarters(back)
WHERE facility_id IS NOT NULL
GROUP BY facility_id, window_start, available_icu_beds
