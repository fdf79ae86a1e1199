WITH $stored_features, $metric, $roads, $triggers, $roads_and_triggers, $close_shapes, $spans, $segments
SELECT r.osm_id, r.sub, r.name, count(*) AS n_segments, count(DISTINCT nullif(s.road, r.fid)) AS n_other_roads
FROM roads r JOIN segments s USING (name)
WHERE r.xmin <= s.xmax + 1e-6 AND s.xmin <= r.xmax + 1e-6 AND r.ymin <= s.ymax + 1e-6 AND s.ymin <= r.ymax + 1e-6
GROUP BY ALL
