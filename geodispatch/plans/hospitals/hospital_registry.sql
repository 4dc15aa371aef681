-- Each prepared hospital with its specialties and its most recently reported wait.
SELECT facility_id, name, state, status,
       if(valid_position(y, x), y, NULL) AS lat,
       if(valid_position(y, x), x, NULL) AS lon,
       icu_beds,
       coalesce(string_agg(specialty, ',' ORDER BY specialty), '') AS specialties,
       count(specialty)::INT AS n_specialties,
       first(p.er_wait_min ORDER BY updated_at DESC NULLS LAST, record_id DESC)
           FILTER (p.er_wait_min IS NOT NULL) AS er_wait_min
FROM prepared_hospitals LEFT JOIN silver_providers p USING (facility_id)
GROUP BY facility_id, name, state, status, x, y, icu_beds
