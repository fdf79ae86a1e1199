WITH $snapshot, $merged, $resolved,
states AS (SELECT osm_id AS id, sub, shape, coalesce(list_sort(map_entries(tags)), []) AS tags FROM resolved),
compared AS (
    SELECT id, len(old.shape)::INT AS vertices_before, len(new.shape)::INT AS vertices_after,
           CASE WHEN old.sub IS NULL THEN 'created' WHEN new.sub IS NULL THEN 'deleted'
                ELSE [NULL, 'shape', 'tags', 'both']
                     [1 + (old.shape != new.shape)::INT + 2 * (old.tags != new.tags)::INT]
           END AS effect
    FROM (FROM states WHERE sub = 0) old FULL JOIN (FROM states WHERE sub = 1) new USING (id)
)
SELECT id, effect, change_kind != 'stored' AS edited_directly, vertices_before, vertices_after
FROM compared JOIN winners USING (id) WHERE element_type = 'way' AND effect IS NOT NULL
