WITH $stored_features, measured AS (FROM features), $roads
SELECT osm_id, sub, highway, maxspeed, outcome, eligible FROM judged_lines
