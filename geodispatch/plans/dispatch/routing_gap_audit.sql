-- Every candidate against the targets of the standard and the reachable-first order.
SELECT c.facility_id, count(*) AS n_candidacies, count(*) FILTER (c.duration_sec < 0) AS n_unrouted,
       count(*) FILTER (c.facility_id = s.facility_id) AS n_chosen,
       count(*) FILTER (c.duration_sec < 0 AND c.facility_id = s.facility_id AND c.facility_id <> r.facility_id)
           AS n_won_by_gap
FROM candidate_travel c
JOIN dispatch_stream s ON s.msg_id = c.msg_id
JOIN dispatch_reachable_first r ON r.msg_id = c.msg_id
GROUP BY c.facility_id
