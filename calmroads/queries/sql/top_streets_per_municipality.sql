WITH $stored_features, $metric, $roads, $triggers,
towns AS (
    SELECT * FROM features WHERE layer = 'polygon' AND tags['boundary'] = 'administrative' AND tags['admin_level'] = '8'
),
social AS (SELECT fid, branch FROM triggers WHERE branch <= 4),
a_edges AS (SELECT * FROM edges SEMI JOIN roads USING (fid)),
b_edges AS (SELECT *, 50 AS reach FROM edges WHERE fid IN (SELECT fid FROM social UNION SELECT fid FROM towns)),
$close_shapes, $distances,
street_roads AS (
    SELECT t.osm_id AS district_id, t.sub AS district_sub, r.name, r.fid, r.length_m
    FROM distances JOIN roads r ON r.fid = a JOIN towns t ON t.fid = b WHERE distance_m = 0 AND r.name != ''
),
served AS (
    SELECT district_id, district_sub, name, count(DISTINCT (branch, b)) AS n_triggers
    FROM street_roads r JOIN distances ON a = r.fid JOIN social s ON s.fid = b GROUP BY ALL
),
sizes AS (
    SELECT district_id, district_sub, name, count(*) AS n_roads, sum(length_m) AS length_m
    FROM street_roads GROUP BY ALL
)
SELECT district_id, district_sub,
       row_number() OVER (PARTITION BY district_id, district_sub ORDER BY n_triggers DESC, name)::INT AS street_rank,
       name, n_triggers, n_roads, length_m
FROM served JOIN sizes USING (district_id, district_sub, name)
QUALIFY street_rank <= 5
