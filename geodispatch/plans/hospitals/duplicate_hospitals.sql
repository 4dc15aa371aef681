-- Every listing against the others with its position and, but for case and punctuation, its name.
SELECT facility_id, min(facility_id) OVER twins AS first_facility_id, count(*) OVER twins AS n_listings
FROM (SELECT *, regexp_replace(lower(name), '[^\pL\p{Nd}]', '', 'g') AS bare FROM hospitals)
WHERE bare <> '' AND valid_position(y, x)
WINDOW twins AS (PARTITION BY bare, x, y)
QUALIFY facility_id > first_facility_id
