-- Touching periods without a free bed, joined up, against all decisions for their hospital.
WITH full_periods AS (
    SELECT *, valid_from IS DISTINCT FROM lag(valid_to) OVER (PARTITION BY facility_id ORDER BY valid_from) AS opens
    FROM capacity_history
    WHERE icu_beds = 0
),
chained AS (
    SELECT *, max(if(opens, valid_from, NULL)) OVER (PARTITION BY facility_id ORDER BY valid_from) AS full_from
    FROM full_periods
),
episodes AS (SELECT facility_id, full_from, last(valid_to ORDER BY valid_from) AS full_until FROM chained GROUP BY ALL)
SELECT e.*, count(msg_id) AS n_sent
FROM episodes e
LEFT JOIN dispatch_stream d ON d.facility_id = e.facility_id
    AND kafka_timestamp >= full_from AND kafka_timestamp < coalesce(full_until, 'infinity')
GROUP BY ALL
