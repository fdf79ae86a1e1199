WITH $stored_features, $metric, $roads, $road_tiles
SELECT zoom, tile_x, tile_y, count(*) AS n_features, sum(n_vertices)::BIGINT AS n_positions,
       min(osm_id) AS min_osm_id, max(osm_id) AS max_osm_id
FROM road_tiles GROUP BY ALL
