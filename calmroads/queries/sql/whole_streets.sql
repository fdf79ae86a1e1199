WITH RECURSIVE $stored_features, $metric, $roads,
named AS (SELECT * FROM classed WHERE n_vertices > 0 AND name != ''),
members AS (SELECT fid AS node, {id: osm_id, sub: sub} AS label FROM named),
visits AS (SELECT DISTINCT fid, name, mx, my FROM vertices JOIN named USING (fid)),
links AS MATERIALIZED (SELECT p.fid AS a, q.fid AS b FROM visits p JOIN visits q USING (name, mx, my)),
$components
SELECT label.id AS osm_id, label.sub AS sub, name, count(*) AS n_roads, sum(length_m) AS length_m,
       sum(if(eligible, 0, length_m)) AS slow_m, count(DISTINCT eligible) = 2 AS mixed_limits
FROM named JOIN components ON node = fid GROUP BY label, name
