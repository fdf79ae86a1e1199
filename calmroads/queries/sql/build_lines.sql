WITH $snapshot, elements AS (SELECT 0 AS state, * FROM snapshot), $resolved,
features AS (FROM resolved WHERE is_line), $metric
SELECT osm_id, highway, name, n_vertices, (len(refs) - n_vertices)::INT AS n_missing,
       parts[1][1].x AS start_x, parts[1][1].y AS start_y, parts[1][-1].x AS end_x, parts[1][-1].y AS end_y, length_m
FROM measured
