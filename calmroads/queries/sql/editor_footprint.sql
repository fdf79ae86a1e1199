WITH $snapshot
SELECT uid, count(*) FILTER (element_type = 'node') AS n_nodes, count(*) FILTER (element_type = 'way') AS n_ways,
       count(*) FILTER (element_type = 'relation') AS n_relations,
       count(*) FILTER (element_type = 'node' AND cardinality(tags) > 0) AS n_tagged_nodes,
       count(tags['maxspeed']) FILTER (element_type = 'way') AS n_speed_tags,
       min(edited_at) AS oldest_edit, max(edited_at) AS newest_edit,
       n_nodes / (SELECT nullif(count(DISTINCT id), 0) FROM osm_nodes) AS node_share
FROM snapshot WHERE uid IS NOT NULL GROUP BY uid
