WITH $snapshot,
split AS (
    SELECT element_type, id, tags['amenity'] AS amenity, tags['leisure'] AS leisure, tags['highway'] AS highway,
           tags['building'] AS building, tags['name'] AS name,
           map_from_entries([t FOR t IN map_entries(tags)
                             IF t.key NOT IN ('amenity', 'leisure', 'highway', 'building', 'name')]) AS tags
    FROM snapshot WHERE cardinality(tags) > 0
)
SELECT * EXCLUDE (tags), $tag_text AS other_tags, cardinality(tags)::INT AS n_other FROM split
