WITH $snapshot, elements AS (SELECT 0 AS state, * FROM snapshot), $resolved,
features AS (
    FROM resolved WHERE is_line
    UNION ALL BY NAME
    SELECT DISTINCT ON (id, version) concat_ws('@', id, version) AS fid, 'point' AS layer, id AS osm_id, version,
           edited_at, tags, tags['amenity'] AS amenity, tags['leisure'] AS leisure, tags['highway'] AS highway,
           tags['building'] AS building, [[{x: 6378137 * radians(lon), y: 6378137 * asinh(tan(radians(lat)))}]] AS parts
    FROM osm_changes WHERE element_type = 'node' AND change_kind != 'delete'
),
$metric, $roads, $triggers, $roads_and_triggers, $close_shapes, $distances
SELECT t.osm_id AS node_id, t.version, branch, r.osm_id, trigger_type, t.edited_at, distance_m
FROM distances JOIN roads r ON r.fid = a JOIN triggers t ON t.fid = b
WHERE t.layer = 'point' AND distance_m <= radius_m AND (branch <= 4 OR r.highway = 'primary')
