WITH RECURSIVE $stored_features, $metric, $roads,
members AS (SELECT fid AS node, {id: osm_id, sub: sub} AS label FROM roads WHERE n_vertices > 0),
visits AS (SELECT DISTINCT fid, mx, my FROM vertices SEMI JOIN roads USING (fid)),
links AS MATERIALIZED (SELECT p.fid AS a, q.fid AS b FROM visits p JOIN visits q USING (mx, my)),
$components
SELECT osm_id, sub, label.id AS island_id, label.sub AS island_sub, count(*) OVER (PARTITION BY label) AS island_roads,
       sum(length_m) OVER (PARTITION BY label) AS island_length_m
FROM roads JOIN components ON node = fid
