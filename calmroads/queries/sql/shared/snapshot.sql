-- The rows of the three element tables, and the highest version of each element.
element_rows AS (
    SELECT 'node' AS element_type, * FROM osm_nodes
    UNION ALL BY NAME SELECT 'way' AS element_type, * FROM osm_ways
    UNION ALL BY NAME SELECT 'relation' AS element_type, * FROM osm_relations
),
snapshot AS (SELECT DISTINCT ON (element_type, id) * FROM element_rows ORDER BY version DESC)
