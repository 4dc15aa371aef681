-- The edges summed up between the nodes that occur more than once in the roads' node lists.
WITH listed AS (
    SELECT a_id AS node_id FROM road_segments
    UNION ALL
    SELECT arg_max(b_id, segment_no) FROM road_segments GROUP BY way_id
),
junctions AS (SELECT node_id FROM listed GROUP BY node_id HAVING count(*) > 1),
numbered AS (
    SELECT way_id, segment_no,
           count(node_id) OVER (
               PARTITION BY way_id ORDER BY segment_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)::INT AS link_no
    FROM road_segments LEFT JOIN junctions ON node_id = b_id
)
SELECT way_id, link_no, along,
       arg_min(src, if(along, segment_no, -segment_no)) AS src, arg_max(dst, if(along, segment_no, -segment_no)) AS dst,
       count(*)::INT AS n_edges, sum(length_m) AS length_m, sum(duration_sec) AS duration_sec
FROM road_network_build JOIN numbered USING (way_id, segment_no)
GROUP BY way_id, link_no, along
