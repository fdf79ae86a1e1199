WITH $snapshot, $merged, $resolved, features AS (FROM resolved WHERE is_line), $metric, $roads, $road_outcomes,
$road_tiles
SELECT zoom, tile_x, tile_y, count(DISTINCT osm_id) FILTER (outcome = 'inserted') AS n_inserted,
       count(DISTINCT osm_id) FILTER (outcome = 'removed') AS n_removed,
       count(DISTINCT osm_id) FILTER (outcome = 'updated') AS n_updated
FROM road_tiles JOIN road_outcomes USING (osm_id) WHERE outcome != 'unchanged' GROUP BY ALL
