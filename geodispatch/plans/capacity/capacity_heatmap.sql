-- Current beds by tenth-of-a-degree tile.
SELECT floor(y * 10)::INT AS cell_lat, floor(x * 10)::INT AS cell_lon, count(*) AS n_hospitals,
       sum(if(icu_beds > 0, icu_beds, 0))::BIGINT AS free_beds, count(*) FILTER (icu_beds = 0) AS n_full,
       count(*) FILTER (coalesce(icu_beds, -1) < 0) AS n_unknown
FROM live_capacity JOIN hospitals USING (facility_id)
WHERE valid_position(y, x)
GROUP BY cell_lat, cell_lon
