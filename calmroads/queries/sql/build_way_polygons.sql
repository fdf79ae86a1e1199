WITH $snapshot, elements AS (SELECT 0 AS state, * FROM snapshot), $resolved,
features AS (FROM resolved WHERE is_area AND len(node_ids) >= 4 AND node_ids[1] = node_ids[-1]), $metric
SELECT osm_id, tags['amenity'] AS amenity, tags['leisure'] AS leisure, tags['building'] AS building, n_vertices,
       length_m AS perimeter_m, mxmin AS xmin, mymin AS ymin, mxmax AS xmax, mymax AS ymax
FROM measured
