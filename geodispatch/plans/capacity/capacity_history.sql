-- Each change of state holds until the next one.
WITH instants AS (
    SELECT facility_id, utc(changed_at) AS valid_from,
           if(op = 'd', NULL, [after_row.icu_beds, after_row.staffed_beds]) AS state
    FROM icu_changes
    QUALIFY row_number() OVER (PARTITION BY facility_id, changed_at ORDER BY lsn DESC) = 1
),
turning_points AS (
    SELECT * FROM instants QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY facility_id ORDER BY valid_from)
)
SELECT facility_id, valid_from, lead(valid_from) OVER (PARTITION BY facility_id ORDER BY valid_from) AS valid_to,
       state[1] AS icu_beds, state[2] AS staffed_beds
FROM turning_points
QUALIFY state IS NOT NULL
