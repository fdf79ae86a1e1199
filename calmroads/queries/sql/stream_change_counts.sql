SELECT to_timestamp(floor(epoch(edited_at) / 3600) * 3600) AS hour_start, element_type,
       count(*) FILTER (change_kind = 'create') AS n_created, count(*) FILTER (change_kind = 'modify') AS n_modified,
       count(*) FILTER (change_kind = 'delete') AS n_deleted,
       count(tags['highway']) FILTER (change_kind != 'delete') AS n_highway,
       min(diff_no) AS first_diff, max(diff_no) AS last_diff
FROM (SELECT DISTINCT ON (element_type, id, version) * FROM osm_changes) GROUP BY ALL
