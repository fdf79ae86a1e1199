-- The winning row of each element after the diffs, and the live elements before (state 0) and after (state 1).
all_versions AS (SELECT *, 'stored' AS change_kind FROM element_rows UNION ALL BY NAME SELECT * FROM osm_changes),
winners AS (SELECT DISTINCT ON (element_type, id) * FROM all_versions ORDER BY version DESC, change_kind != 'stored'),
elements AS (
    SELECT 0 AS state, * FROM snapshot
    UNION ALL BY NAME SELECT 1 AS state, * FROM winners WHERE change_kind != 'delete'
)
