-- Each distinct change against the one before it in the log.
WITH changes AS (
    SELECT facility_id, lsn, changed_at, before_row::VARCHAR AS old, after_row::VARCHAR AS new, count(*) AS copies
    FROM icu_changes
    GROUP BY ALL
),
compared AS (
    SELECT *, row_number() OVER log > 1 AND old IS DISTINCT FROM lag(new) OVER log AS breaks,
           changed_at < lag(changed_at) OVER log AS backwards
    FROM changes
    WINDOW log AS (PARTITION BY facility_id ORDER BY lsn)
)
SELECT facility_id, sum(copies)::BIGINT AS n_events, count(*) AS n_changes, count(*) FILTER (breaks) AS n_breaks,
       min(lsn) FILTER (breaks) AS first_break_lsn, count(*) FILTER (backwards) AS n_backwards
FROM compared
GROUP BY facility_id
