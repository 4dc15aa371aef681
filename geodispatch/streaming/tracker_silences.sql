-- The gaps between an ambulance's signs of life, and from its last one to the end of the feed.
WITH signs AS (SELECT DISTINCT ambulance_id, utc(received_at) AS silent_from FROM ambulance_gps),
gaps AS (
    SELECT *, lead(silent_from) OVER (PARTITION BY ambulance_id ORDER BY silent_from) AS silent_until,
           coalesce(silent_until, max(silent_from) OVER ()) AS measured_to
    FROM signs
)
SELECT ambulance_id, silent_from, silent_until, seconds_between(silent_from, measured_to) AS silent_sec
FROM gaps
WHERE ambulance_id IS NOT NULL AND silent_sec > 600
