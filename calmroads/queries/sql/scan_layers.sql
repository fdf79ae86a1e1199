WITH $stored_features, $metric
SELECT layer, (SELECT count(*) FROM layer_rows r WHERE r.layer = m.layer) AS n_rows, count(*) AS n_features,
       count(DISTINCT osm_id) AS n_objects, count(*) FILTER (n_vertices = 0) AS n_without_geometry,
       sum(n_vertices)::BIGINT AS n_vertices,
       min(west) AS west, min(south) AS south, max(east) AS east, max(north) AS north
FROM measured m GROUP BY layer
