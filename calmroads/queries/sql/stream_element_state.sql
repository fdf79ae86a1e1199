SELECT DISTINCT ON (element_type, id) element_type, id, version, edited_at, change_kind = 'delete' AS is_deleted,
       if(is_deleted OR element_type != 'node', NULL, lon) AS lon,
       if(is_deleted OR element_type != 'node', NULL, lat) AS lat,
       if(is_deleted, NULL, $tag_text) AS tag_text,
       count(DISTINCT version) OVER (PARTITION BY element_type, id) AS n_versions
FROM osm_changes ORDER BY version DESC
