WITH $snapshot,
counts AS (
    SELECT element_type, id, count(*) AS n_rows, count(DISTINCT version) AS n_versions FROM element_rows GROUP BY ALL
)
SELECT element_type, id, version, edited_at, uid, $tag_text AS tag_text, n_rows, n_versions
FROM snapshot JOIN counts USING (element_type, id)
