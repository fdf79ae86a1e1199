WITH $snapshot, $merged,
versions AS (
    SELECT DISTINCT ON (id, version) id, version, edited_at, tags['highway'] AS highway, tags['maxspeed'] AS maxspeed,
           if(change_kind != 'delete' AND highway IN ('primary', 'secondary', 'tertiary', 'residential'),
              highway || coalesce('=' || maxspeed, ''), '') AS state
    FROM all_versions WHERE element_type = 'way' ORDER BY change_kind != 'stored'
),
openings AS (
    FROM versions QUALIFY state != '' AND state != lag(state, 1, '') OVER (PARTITION BY id ORDER BY version)
)
SELECT DISTINCT ON (o.id, o.version) o.id, o.version AS from_version, later.version AS until_version,
       o.edited_at AS valid_from, later.edited_at AS valid_until, o.highway, o.maxspeed,
       coalesce(regexp_full_match(o.maxspeed, '0*([12]?[0-9]|30)|DE:zone:[123]0|walk'), false) AS is_slow
FROM openings o LEFT JOIN versions later ON later.id = o.id AND later.version > o.version AND later.state != o.state
ORDER BY later.version
