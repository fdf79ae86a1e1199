WITH $stored_features
SELECT layer, osm_id, count(*) AS n_rows, count(DISTINCT sub) AS n_subs,
       CASE WHEN n_subs = 1 THEN 'copies' WHEN n_subs = n_rows THEN 'split' ELSE 'both' END AS cause
FROM layer_rows GROUP BY layer, osm_id HAVING count(*) > 1
