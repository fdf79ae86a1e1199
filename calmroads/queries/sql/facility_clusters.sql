WITH RECURSIVE $stored_features, $metric, $triggers,
members AS (
    SELECT branch || fid AS node, fid, {branch: branch, id: osm_id, sub: sub} AS label
    FROM triggers WHERE branch <= 4 AND n_vertices > 0
),
a_edges AS (SELECT * FROM edges SEMI JOIN members USING (fid)),
b_edges AS (SELECT *, 100 AS reach FROM a_edges),
$close_shapes, $distances,
links AS MATERIALIZED (
    SELECT p.node AS a, q.node AS b
    FROM (SELECT a, b FROM distances UNION SELECT b, a FROM distances) d
    JOIN members p ON p.fid = d.a JOIN members q ON q.fid = d.b
    WHERE p.node != q.node
),
$components
SELECT m.label.branch AS branch, m.label.id AS osm_id, m.label.sub AS sub,
       c.label.branch AS cluster_branch, c.label.id AS cluster_id, c.label.sub AS cluster_sub,
       count(*) OVER (PARTITION BY c.label) AS cluster_size,
       (SELECT count(*) FROM links WHERE a = m.node) AS n_neighbours
FROM members m JOIN components c ON c.node = m.node
