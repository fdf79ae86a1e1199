WITH $stored_features, $metric, $roads, $triggers, $roads_and_triggers, $close_shapes, $distances
SELECT r.osm_id, r.sub, branch, t.osm_id AS trigger_id, t.sub AS trigger_sub, r.highway, trigger_type, distance_m
FROM distances JOIN roads r ON r.fid = a JOIN triggers t ON t.fid = b
WHERE distance_m <= radius_m AND (branch <= 4 OR r.highway = 'primary')
