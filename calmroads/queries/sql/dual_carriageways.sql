WITH $stored_features, $metric, $roads,
one_ways AS (
    SELECT fid, osm_id, sub, name, arg_max(x, vertex_no) - arg_min(x, vertex_no) AS east,
           arg_max(y, vertex_no) - arg_min(y, vertex_no) AS north
    FROM roads JOIN vertices USING (fid) WHERE tags['oneway'] = 'yes' AND name != '' GROUP BY fid, osm_id, sub, name
),
a_edges AS (SELECT * FROM edges SEMI JOIN one_ways USING (fid)),
b_edges AS (SELECT *, 40 AS reach FROM a_edges),
$close_shapes, $spans,
alongside AS (
    SELECT a, b, sum(metres) AS metres
    FROM (SELECT a, b, greatest(0, hi - greatest(lo, max(hi) OVER earlier)) AS metres FROM spans
          WINDOW earlier AS (PARTITION BY a, b ORDER BY lo ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
    GROUP BY a, b
)
SELECT r.osm_id, r.sub, o.osm_id AS other_id, o.sub AS other_sub, r.name,
       forth.metres AS alongside_m, back.metres AS other_alongside_m
FROM alongside forth JOIN alongside back ON back.a = forth.b AND back.b = forth.a
JOIN one_ways r ON r.fid = forth.a JOIN one_ways o ON o.fid = forth.b
WHERE (r.osm_id, r.sub) < (o.osm_id, o.sub) AND r.name = o.name AND r.east * o.east + r.north * o.north < 0
  AND least(forth.metres, back.metres) >= 100
