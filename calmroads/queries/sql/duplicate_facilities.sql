WITH $stored_features, $metric, $triggers,
a_edges AS (SELECT * FROM edges WHERE fid IN (SELECT fid FROM triggers WHERE branch = 2)),
b_edges AS (SELECT *, 1 AS reach FROM edges WHERE fid IN (SELECT fid FROM triggers WHERE branch = 1)),
$close_shapes, $distances
SELECT p.osm_id AS point_id, p.sub AS point_sub, q.osm_id AS polygon_id, q.sub AS polygon_sub,
       if(p.amenity = q.amenity, p.amenity, p.leisure) AS facility_kind, p.tags['name'] = q.tags['name'] AS same_name
FROM distances JOIN features p ON p.fid = a JOIN features q ON q.fid = b
WHERE distance_m = 0 AND (p.amenity = q.amenity OR p.leisure = q.leisure)
