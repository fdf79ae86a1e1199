WITH $stored_features,
accepted(layers, tag_key, allowed) AS (VALUES
    (['line'], 'highway', ['primary', 'secondary', 'tertiary', 'residential', 'crossing']),
    (['point'], 'highway', ['crossing']),
    (['point', 'line'], 'crossing', ['zebra']),
    (['point', 'line'], 'crossing_ref', ['zebra']),
    (['point', 'polygon'], 'amenity',
     ['school', 'kindergarten', 'childcare', 'nursing_home', 'hospital', 'social_facility']),
    (['point', 'polygon'], 'social_facility:for', ['senior']),
    (['point', 'polygon'], 'leisure', ['playground']),
    (['point', 'polygon'], 'building', ['residential', 'apartments', 'house', 'terrace'])
),
looked_up AS (
    SELECT layer, osm_id, sub, tag_key, allowed,
           CASE tag_key WHEN 'highway' THEN highway WHEN 'amenity' THEN amenity WHEN 'leisure' THEN leisure
                WHEN 'building' THEN building ELSE tags[tag_key] END AS tag_value,
           translate(tag_value, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
    FROM features JOIN accepted ON list_contains(layers, layer)
),
itemised AS (
    SELECT *, [trim(item, ' ' || chr(9) || chr(10) || chr(13)) FOR item IN string_split(lowered, ';')] AS items
    FROM looked_up WHERE NOT list_contains(allowed, tag_value)
)
SELECT layer, osm_id, sub, tag_key, tag_value,
       [item FOR item IN items IF list_contains(allowed, item)][1] AS suggested_value
FROM itemised WHERE list_has_any(items, allowed)
