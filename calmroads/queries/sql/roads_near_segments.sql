WITH $stored_features, $metric, $roads, $triggers, $roads_and_triggers, $close_shapes, $spans, $segments,
near AS (
    WITH b_edges AS (
        SELECT sid AS fid, false AS is_area, x, y, dx, dy, hi - lo AS len, 50 AS reach FROM segment_spans
    ),
    $close_shapes, $distances
    SELECT a AS fid, distance_m, branch <= 4 AS is_social,
           r.xmin <= s.xmax + 1e-6 AND s.xmin <= r.xmax + 1e-6
           AND r.ymin <= s.ymax + 1e-6 AND s.ymin <= r.ymax + 1e-6 AS counts
    FROM distances JOIN roads r ON r.fid = a JOIN segments s ON sid = b
)
SELECT osm_id, sub,
       count(*) FILTER (counts AND is_social) > 0 AS social_within_50,
       count(*) FILTER (counts AND NOT is_social AND distance_m <= 5) > 0 AS noise_within_5,
       count(*) FILTER (counts AND distance_m <= 1) > 0 AS any_within_1,
       count(*) FILTER (is_social) > 0 AS social_ignoring_boxes
FROM roads LEFT JOIN near USING (fid) GROUP BY osm_id, sub
