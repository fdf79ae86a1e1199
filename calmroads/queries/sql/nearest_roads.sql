WITH $stored_features, $metric, $roads, $triggers,
facilities AS (SELECT * FROM triggers WHERE branch <= 2 AND n_vertices > 0),
-- The farthest corners of two boxes bound the distance, so the third least such bound is a safe reach.
reaches AS (
    SELECT t.fid, list_max(min(sqrt(greatest(t.xmax - r.xmin, r.xmax - t.xmin) ^ 2
                                    + greatest(t.ymax - r.ymin, r.ymax - t.ymin) ^ 2), 3)) + 1 AS reach
    FROM facilities t JOIN roads r ON r.n_vertices > 0 GROUP BY t.fid
),
a_edges AS (SELECT * FROM edges SEMI JOIN roads USING (fid)),
b_edges AS (SELECT * FROM edges JOIN reaches USING (fid)),
$close_shapes, $distances
SELECT branch, t.osm_id AS trigger_id, t.sub AS trigger_sub,
       row_number() OVER (PARTITION BY b ORDER BY round(distance_m * 1000), r.osm_id, r.sub)::INT AS road_rank,
       r.osm_id, r.sub, r.highway, distance_m
FROM distances JOIN facilities t ON t.fid = b JOIN roads r ON r.fid = a
QUALIFY road_rank <= 3
