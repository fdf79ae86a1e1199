WITH $snapshot
SELECT id AS osm_id, tags['amenity'] AS amenity, tags['leisure'] AS leisure, tags['highway'] AS highway,
       tags['building'] AS building,
       len([k FOR k IN map_keys(tags) IF k NOT IN ('amenity', 'leisure', 'highway', 'building')])::INT AS n_other_tags,
       6378137 * radians(lon) AS x, 6378137 * ln(tan(pi() / 4 + radians(lat) / 2)) AS y
FROM snapshot WHERE element_type = 'node' AND cardinality(tags) > 0
