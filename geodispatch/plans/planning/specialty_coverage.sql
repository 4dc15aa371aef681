-- Each message that needs a specialty, against the offers of all hospitals in range and of its target.
WITH needs AS (
    SELECT msg_id, lower(trim(try(decode(payload)::JSON ->> '$.Needed_Specialty'), ' ')) AS specialty
    FROM incident_messages
)
SELECT n.specialty, count(DISTINCT n.msg_id) AS n_messages,
       count(DISTINCT n.msg_id) FILTER (p.facility_id IS NOT NULL) AS n_in_range,
       count(DISTINCT n.msg_id) FILTER (p.facility_id = d.facility_id) AS n_sent_there
FROM needs n
JOIN dispatch_stream d ON d.msg_id = n.msg_id
LEFT JOIN hospitals_in_radius r ON r.msg_id = n.msg_id
LEFT JOIN silver_providers p ON p.facility_id = r.facility_id AND p.specialty = n.specialty
WHERE n.specialty <> ''
GROUP BY n.specialty
