WITH $snapshot, $merged,
shown AS (
    SELECT element_type, id, lon, lat, $tag_text AS tag_text,
           if(element_type = 'node', NULL, coalesce(
               array_to_string(refs, ','),
               array_to_string([concat_ws(':', m.type, m.ref, m.role) FOR m IN members], ','), '')) AS ref_text
    FROM elements WHERE state = 1
)
SELECT element_type, id,
       CASE WHEN change_kind = 'stored' THEN 'unchanged' WHEN change_kind = 'delete' THEN 'deleted'
            WHEN snapshot.version IS NULL THEN 'inserted' ELSE 'updated' END AS outcome,
       winners.version, shown.lon, shown.lat, ref_text, tag_text
FROM winners LEFT JOIN snapshot USING (element_type, id) LEFT JOIN shown USING (element_type, id)
