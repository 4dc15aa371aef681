-- For each message, the highest score among all hospitals in range.
WITH needs AS (
    SELECT msg_id, lower(trim(try(decode(payload)::JSON ->> '$.Needed_Specialty'), ' ')) AS specialty
    FROM incident_messages
),
scored AS (
    SELECT h.msg_id, h.facility_id, h.distance_m,
           if(h.duration_sec >= 0, 600 / greatest(h.duration_sec, 1), 0)
           + 2e-2 * if(c.icu_beds < 0, 0, coalesce(c.icu_beds, r.icu_beds))
           + (p.specialty IS NOT NULL)::INT
           + if(r.er_wait_min >= 0, 10 / greatest(r.er_wait_min, 1), 0) AS score
    FROM hospitals_by_distance h
    JOIN needs n ON n.msg_id = h.msg_id
    JOIN hospital_registry r ON r.facility_id = h.facility_id
    LEFT JOIN live_capacity c ON c.facility_id = h.facility_id
    LEFT JOIN silver_providers p ON p.facility_id = h.facility_id AND p.specialty = n.specialty
)
SELECT msg_id, count(facility_id) OVER (PARTITION BY msg_id)::INT AS n_candidates, facility_id, score
FROM needs LEFT JOIN scored USING (msg_id)
QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY round(score, 9) DESC, distance_m, facility_id) = 1
