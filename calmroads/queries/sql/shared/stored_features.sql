-- The rows of the three layers, and each feature once.
layer_rows AS (
    SELECT 'point' AS layer, * FROM layer_points
    UNION ALL BY NAME SELECT 'line' AS layer, * FROM layer_lines
    UNION ALL BY NAME SELECT 'polygon' AS layer, * FROM layer_polygons
),
features AS (
    SELECT DISTINCT ON (layer, osm_id, sub) concat_ws('/', layer, osm_id, sub) AS fid, *, geom.parts AS parts
    FROM layer_rows
)
