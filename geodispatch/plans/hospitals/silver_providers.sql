-- The newest usable record of each hospital and specialty.
SELECT facility_id,
       lower(trim(p.specialty, ' ')) AS specialty,
       CASE WHEN regexp_full_match(trim(p.er_wait_min, ' '), '[0-9]+(\.[0-9]+)?')
            THEN trim(p.er_wait_min, ' ')::DOUBLE END AS er_wait_min,
       utc(p.updated_at) AS updated_at,
       record_id
FROM providers p
WHERE facility_id IS NOT NULL AND trim(p.specialty, ' ') <> ''
QUALIFY row_number() OVER (
    PARTITION BY facility_id, lower(trim(p.specialty, ' ')) ORDER BY p.updated_at DESC NULLS LAST, record_id DESC) = 1
