WITH $stored_features, $metric, $roads, $triggers, $roads_and_triggers, $close_shapes, $spans, $segments,
ordered AS (
    SELECT *, max(hi) OVER (PARTITION BY sid ORDER BY lo ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS so_far
    FROM segment_spans
)
SELECT osm_id, sub, branch, trigger_id, trigger_sub, name AS road_name, trigger_type,
       (1 + count(*) FILTER (lo - so_far >= 0.001))::INT AS n_stretches, min(lo) AS from_m, max(hi) AS to_m,
       sum(greatest(hi - greatest(lo, so_far), 0)) AS length_m
FROM ordered GROUP BY ALL
