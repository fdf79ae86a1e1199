-- The least `label` of the `members` that each `node` can reach over the symmetric `links`.
components(node, label) USING KEY (node) AS (
    SELECT node, label FROM members
    UNION ALL
    SELECT links.b, min(changed.label)
    FROM components changed
    JOIN links ON links.a = changed.node
    JOIN recurring.components known ON known.node = links.b
    WHERE changed.label < known.label
    GROUP BY links.b
)
