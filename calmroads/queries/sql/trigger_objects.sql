WITH $stored_features, $metric, $triggers
SELECT branch, osm_id, sub, trigger_type, radius_m,
       xmin - radius_m AS xmin, ymin - radius_m AS ymin, xmax + radius_m AS xmax, ymax + radius_m AS ymax
FROM triggers
