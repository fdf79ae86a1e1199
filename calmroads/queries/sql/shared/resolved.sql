-- The ways of `elements` with the nodes that exist in the same state, shaped as features whose sub is that state.
found_nodes AS (
    SELECT w.state, w.id, list((n.lon, n.lat) ORDER BY place) AS shape,
           list(n.id ORDER BY place) FILTER (n.lon + n.lat IS NOT NULL) AS node_ids,
           list({x: 6378137 * radians(n.lon), y: 6378137 * asinh(tan(radians(n.lat)))} ORDER BY place)
               FILTER (n.lon + n.lat IS NOT NULL) AS part
    FROM (SELECT state, id, unnest(refs) AS ref, generate_subscripts(refs, 1) AS place FROM elements) w
    JOIN elements n ON n.element_type = 'node' AND n.state = w.state AND n.id = w.ref
    GROUP BY ALL
),
resolved AS MATERIALIZED (
    SELECT concat_ws('/', id, state) AS fid, 'line' AS layer, id AS osm_id, state AS sub, version, tags, refs,
           tags['highway'] AS highway, tags['name'] AS name, [part] AS parts, coalesce(shape, []) AS shape, node_ids,
           coalesce(len(refs) >= 4 AND refs[1] = refs[-1] AND tags['area'] IS DISTINCT FROM 'no'
                    AND (tags['area'] = 'yes' OR list_has_any(map_keys(tags), ['building', 'amenity', 'leisure'])),
                    false) AS is_area,
           cardinality(tags) > 0 AND NOT is_area AND len(part) >= 2 AS is_line
    FROM elements LEFT JOIN found_nodes USING (state, id)
    WHERE element_type = 'way'
)
