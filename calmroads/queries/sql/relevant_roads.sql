WITH $stored_features, $metric, $roads
SELECT osm_id, sub, highway, name, n_vertices, length_m, xmin, ymin, xmax, ymax FROM roads
