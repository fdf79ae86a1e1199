WITH $snapshot,
owners AS (
    SELECT element_type AS owner_type, id AS owner_id,
           coalesce(members, [{type: 'node', ref: r, role: ''} FOR r IN refs]) AS listed
    FROM snapshot
),
entries AS (SELECT *, unnest(listed) AS entry, generate_subscripts(listed, 1) - 1 AS entry_no FROM owners)
SELECT owner_type, owner_id, entry_no::INT AS entry_no, entry.type AS ref_type, entry.ref AS ref_id,
       len(listed)::INT AS n_entries
FROM entries ANTI JOIN snapshot ON element_type = entry.type AND id = entry.ref
