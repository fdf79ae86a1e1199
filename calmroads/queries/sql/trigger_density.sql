WITH $stored_features, $metric, $triggers
SELECT cell_m, floor((xmin + xmax) / 2 / cell_m)::INT AS cell_x, floor((ymin + ymax) / 2 / cell_m)::INT AS cell_y,
       count(*) FILTER (branch IN (1, 2)) AS n_facilities, count(*) FILTER (branch IN (3, 4)) AS n_crossings,
       count(*) FILTER (branch IN (5, 6)) AS n_homes
FROM (SELECT *, unnest([250, 1000, 4000]) AS cell_m FROM triggers WHERE n_vertices > 0) GROUP BY ALL
