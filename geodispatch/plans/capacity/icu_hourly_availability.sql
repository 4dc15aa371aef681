-- Every period with a usable count, cut at each hour.
WITH periods AS (
    SELECT * REPLACE (coalesce(valid_to, (SELECT max(utc(changed_at)) FROM icu_changes)) AS valid_to)
    FROM capacity_history
    WHERE icu_beds >= 0
),
hours AS (
    SELECT *, unnest(generate_series(date_trunc('hour', valid_from), valid_to, INTERVAL 1 HOUR)) AS hour_start
    FROM periods
),
parts AS (
    SELECT *, greatest(valid_from, hour_start) AS since, least(valid_to, hour_start + INTERVAL 1 HOUR) AS till
    FROM hours
)
SELECT facility_id, hour_start, sum(seconds_between(since, till)) AS known_sec,
       sum(icu_beds * seconds_between(since, till)) / known_sec AS avg_free_beds,
       min(icu_beds) AS min_free_beds, max(icu_beds) AS max_free_beds
FROM parts
WHERE since < till
GROUP BY facility_id, hour_start
