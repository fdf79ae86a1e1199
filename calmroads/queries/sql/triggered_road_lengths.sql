WITH $stored_features, $metric, $roads, $triggers, $roads_and_triggers, $close_shapes, $spans, $segments,
added AS (
    SELECT road AS fid, sid, scope, greatest(0, hi - greatest(lo, max(hi) OVER earlier)) AS metres
    FROM (SELECT *, unnest([trigger_type, 'any']) AS scope FROM segment_spans)
    WINDOW earlier AS (PARTITION BY road, scope ORDER BY lo ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT osm_id, sub, length_m, count(DISTINCT sid) AS n_segments,
       sum(if(scope = 'social_facilities', metres, 0)) AS social_m,
       sum(if(scope = 'noise_protection', metres, 0)) AS noise_m, sum(if(scope = 'any', metres, 0)) AS triggered_m
FROM roads LEFT JOIN added USING (fid) WHERE n_vertices > 0 GROUP BY ALL
