-- The prepared hospitals that have a valid position.
SELECT facility_id, name, y AS lat, x AS lon, icu_beds FROM prepared_hospitals WHERE valid_position(y, x)
