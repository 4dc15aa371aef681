-- Each incident's latest target against the hospital in the last crew report that names one.
WITH taken AS (
    SELECT incident_id, first(facility_id ORDER BY closed_at DESC NULLS LAST, facility_id) AS taken_to
    FROM incident_closures
    WHERE facility_id IS NOT NULL
    GROUP BY incident_id
)
SELECT facility_id, count(*) AS n_recommended, count(taken_to) AS n_transported,
       count(*) FILTER (taken_to = facility_id) AS n_followed, avg((taken_to = facility_id)::INT) AS followed_share
FROM decision_history LEFT JOIN taken USING (incident_id)
WHERE facility_id IS NOT NULL
GROUP BY facility_id
