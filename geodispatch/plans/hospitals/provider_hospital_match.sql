-- Each record of an unknown facility against every hospital of its state. DuckDB counts edits in bytes,
-- so each pair is first respelled in an alphabet of one-byte letters.
WITH orphans AS (
    SELECT record_id, state, regexp_extract_all(lower(provider_name), '[\pL\p{Nd}]') AS given
    FROM providers p
    WHERE NOT EXISTS (SELECT 1 FROM hospitals h WHERE h.facility_id = p.facility_id)
),
known AS (SELECT facility_id, state, regexp_extract_all(lower(name), '[\pL\p{Nd}]') AS listed FROM hospitals),
pairs AS (
    SELECT *, list_distinct(given || listed) AS letters
    FROM orphans JOIN known USING (state)
    WHERE len(given) > 0 AND len(listed) > 0
),
measured AS (
    SELECT record_id, facility_id,
           levenshtein(array_to_string([chr(list_position(letters, c)) FOR c IN given], ''),
                       array_to_string([chr(list_position(letters, c)) FOR c IN listed], ''))::INT AS edits
    FROM pairs
)
SELECT o.record_id, count(edits)::INT AS n_candidates,
       first(m.facility_id ORDER BY edits, m.facility_id) AS facility_id, min(edits) AS edit_distance
FROM orphans o LEFT JOIN measured m ON m.record_id = o.record_id AND edits <= 4
GROUP BY o.record_id
