WITH $stored_features, $metric, $roads, $triggers,
primaries AS (SELECT * FROM roads WHERE highway = 'primary' AND n_vertices > 0),
a_edges AS (SELECT * FROM edges SEMI JOIN primaries USING (fid)),
b_edges AS (SELECT *, 25 AS reach FROM edges WHERE fid IN (SELECT fid FROM triggers WHERE branch >= 5)),
$close_shapes, $distances
SELECT osm_id, sub, name,
       count(*) FILTER (distance_m <= 5) AS homes_5m, count(*) FILTER (distance_m <= 10) AS homes_10m,
       count(distance_m) AS homes_25m, homes_5m * 1000 / nullif(length_m, 0) AS homes_per_km
FROM primaries LEFT JOIN distances ON a = fid GROUP BY osm_id, sub, name, length_m
