WITH $stored_features, $metric, $roads, $triggers,
social AS (SELECT * FROM triggers WHERE branch <= 4),
a_edges AS (SELECT * FROM edges SEMI JOIN classed USING (fid)),
b_edges AS (SELECT *, 50 AS reach FROM edges SEMI JOIN social USING (fid)),
$close_shapes, $distances
SELECT branch, t.osm_id, t.sub, count(*) FILTER (NOT eligible) AS n_slow, count(*) FILTER (eligible) AS n_eligible,
       ['no_road', 'protected', 'unprotected', 'partly'][1 + sign(n_slow) + 2 * sign(n_eligible)] AS status,
       first(r.highway ORDER BY r.highway = 'residential', r.highway) FILTER (eligible) AS top_class
FROM social t LEFT JOIN distances ON b = t.fid LEFT JOIN classed r ON r.fid = a
GROUP BY branch, t.osm_id, t.sub
