WITH $stored_features, $metric, $roads, $triggers,
extras AS (
    SELECT fid, 50 AS reach FROM features
    WHERE layer != 'line' AND (amenity = 'place_of_worship' OR leisure IN ('sports_centre', 'pitch'))
),
a_edges AS (SELECT * FROM edges SEMI JOIN roads USING (fid)),
b_edges AS (SELECT * FROM edges JOIN (FROM extras UNION SELECT fid, radius_m FROM triggers) USING (fid)),
$close_shapes, $spans, $segments,
scoped AS (
    SELECT road AS fid, NULL AS extra, lo, hi, unnest(['before', 'after']) AS scope FROM segment_spans
    UNION ALL
    SELECT a, b, lo, hi, 'after' FROM spans s JOIN extras e ON e.fid = s.b AND e.reach = s.reach
),
added AS (
    SELECT *, greatest(0, hi - greatest(lo, max(hi) OVER earlier)) AS metres FROM scoped
    WINDOW earlier AS (PARTITION BY fid, scope ORDER BY lo ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT osm_id, sub, highway, count(DISTINCT extra) AS n_extra, sum(if(scope = 'before', metres, 0)) AS before_m,
       sum(if(scope = 'after', metres, 0)) AS after_m, bool_and(scope = 'after') AS newly_triggered
FROM roads JOIN added USING (fid) GROUP BY ALL HAVING n_extra > 0
