WITH $stored_features, $metric, $roads, $triggers, $roads_and_triggers, $close_shapes, $spans, $segments
SELECT osm_id, sub, branch, trigger_id, trigger_sub, trigger_type AS seed_type, 150::DOUBLE AS radius_m,
       xmin - 150 AS xmin, ymin - 150 AS ymin, xmax + 150 AS xmax, ymax + 150 AS ymax
FROM segments
UNION ALL
SELECT osm_id, sub, 0, 0, 0, highway, 0, xmin, ymin, xmax, ymax
FROM roads WHERE n_vertices > 0 AND highway = 'residential'
