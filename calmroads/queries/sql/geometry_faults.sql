WITH $stored_features, $metric, chosen AS (SELECT *, fid AS family FROM edges), $crossings,
faults AS (
    SELECT fid, 'no_geometry' AS fault, 1 AS n_cases FROM measured WHERE n_vertices = 0
    UNION ALL
    SELECT fid, 'repeated_vertex', count(*) FROM edges WHERE mdx = 0 AND mdy = 0 AND fid NOT LIKE 'point%' GROUP BY fid
    UNION ALL
    SELECT fid, 'collapsed', count(*)
    FROM (SELECT fid FROM vertices WHERE layer != 'point' GROUP BY fid, part_no HAVING count(DISTINCT (mx, my)) = 1)
    GROUP BY fid
    UNION ALL
    SELECT a, 'self_crossing', count(*) // 2 FROM crossings GROUP BY a
)
SELECT layer, osm_id, sub, fault, n_cases FROM faults JOIN features USING (fid)
