WITH RECURSIVE $snapshot, elements AS (SELECT 0 AS state, * FROM snapshot), $resolved,
features AS (FROM resolved WHERE len(node_ids) >= 2), $metric,
entries AS (
    SELECT id, tags['route'] AS route, tags['ref'] AS route_ref, unnest(s.members) AS entry
    FROM snapshot s WHERE element_type = 'relation' AND tags['type'] = 'route'
),
members AS MATERIALIZED (
    SELECT DISTINCT concat_ws('/', id, osm_id) AS node, osm_id AS label, id, route, route_ref, length_m,
           [node_ids[1], node_ids[-1]] AS ends
    FROM entries JOIN measured ON entry.type = 'way' AND entry.ref = osm_id
),
links AS MATERIALIZED (
    SELECT p.node AS a, q.node AS b FROM members p JOIN members q USING (id) WHERE list_has_any(p.ends, q.ends)
),
$components
SELECT -id AS osm_id, (row_number() OVER (PARTITION BY id ORDER BY c.label) - 1)::INT AS sub, c.label AS first_way_id,
       route, route_ref, count(*)::INT AS n_ways, sum(length_m) AS length_m
FROM members JOIN components c USING (node) GROUP BY id, c.label, route, route_ref
