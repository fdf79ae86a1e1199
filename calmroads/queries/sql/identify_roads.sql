WITH
clicks AS (
    SELECT DISTINCT probe_id, lon, lat, coalesce(lon BETWEEN 0 AND 18 AND lat BETWEEN 40 AND 70, false) AS usable
    FROM map_probes
),
features AS (
    (SELECT DISTINCT ON (osm_id, sub) concat_ws('/', osm_id, sub) AS fid, 'line' AS layer, *, geom.parts AS parts
     FROM layer_lines)
    UNION ALL BY NAME
    SELECT probe_id::VARCHAR AS fid, 'point' AS layer,
           [[{x: 6378137 * radians(lon), y: 6378137 * asinh(tan(radians(lat)))}]] AS parts
    FROM clicks WHERE usable
),
$metric, $roads,
a_edges AS (SELECT * FROM edges WHERE fid NOT LIKE '%/%'),
b_edges AS (SELECT *, 20 AS reach FROM edges SEMI JOIN roads USING (fid)),
$close_shapes, $distances
SELECT DISTINCT ON (probe_id) probe_id, usable, osm_id, sub, highway, name, distance_m,
       count(b) OVER (PARTITION BY probe_id) AS n_within
FROM clicks LEFT JOIN distances ON a = probe_id::VARCHAR LEFT JOIN roads ON fid = b
ORDER BY round(distance_m * 1000), osm_id, sub
