WITH $stored_features, $metric, $roads
SELECT maxspeed, outcome, count(*) AS n_roads, count(*) FILTER (highway = 'primary') AS n_primary,
       sum(coalesce(length_m, 0)) AS length_m, count(*) / (SELECT count(*) FROM classed) AS road_share,
       min(osm_id) AS example_osm_id
FROM classed WHERE maxspeed IS NOT NULL GROUP BY maxspeed, outcome
