WITH $stored_features, $metric, $roads,
chosen AS (SELECT *, 0 AS family FROM edges SEMI JOIN roads USING (fid)), $crossings
SELECT r.osm_id, r.sub, o.osm_id AS other_id, o.sub AS other_sub, count(*) AS n_crossings,
       CASE WHEN r.tags['bridge'] != 'no' OR o.tags['bridge'] != 'no' THEN 'bridge'
            WHEN r.tags['tunnel'] != 'no' OR o.tags['tunnel'] != 'no' THEN 'tunnel'
            WHEN coalesce(r.tags['layer'], '0') != coalesce(o.tags['layer'], '0') THEN 'layer'
            ELSE 'unexplained' END AS explanation
FROM crossings JOIN roads r ON r.fid = a JOIN roads o ON o.fid = b
WHERE (r.osm_id, r.sub) < (o.osm_id, o.sub) GROUP BY ALL
