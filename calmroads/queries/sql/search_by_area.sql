WITH $stored_features, $metric, $roads,
windows AS (SELECT DISTINCT * FROM map_views WHERE west <= east AND south <= north AND NOT isnan(east + north))
SELECT view_id, osm_id, sub, highway,
       r.west >= v.west AND r.east <= v.east AND r.south >= v.south AND r.north <= v.north AS contained
FROM windows v JOIN roads r ON r.west <= v.east AND v.west <= r.east AND r.south <= v.north AND v.south <= r.north
