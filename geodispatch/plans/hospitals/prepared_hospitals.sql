-- The hospitals that have a bed count, with their estimated ICU beds.
SELECT facility_id, nullif(name, '') AS name, x, y, nullif(state, '') AS state, nullif(status, '') AS status, beds,
       greatest(round_even(beds * CASE WHEN beds < 100 THEN 5e-2 WHEN beds < 500 THEN 1e-1 ELSE 15e-2 END, 0), 1)::INT
           AS icu_beds
FROM hospitals
WHERE beds > 0 AND NOT isnan(beds)
