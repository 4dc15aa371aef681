-- Uncovered and underserved incidents by tenth-of-a-degree tile.
SELECT floor(lat * 10)::INT AS cell_lat, floor(lon * 10)::INT AS cell_lon, count(*) AS n_incidents,
       count(*) - count(beds) AS n_uncovered, count(*) FILTER (beds < beds_needed(severity)) AS n_underserved,
       (n_uncovered + n_underserved) / n_incidents AS gap_share
FROM best_beds_in_range
GROUP BY cell_lat, cell_lon
HAVING gap_share > 0
