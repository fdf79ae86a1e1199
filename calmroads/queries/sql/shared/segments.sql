-- The spans of each road in the buffer of each trigger that applies to it, and each segment's box.
segment_spans AS MATERIALIZED (
    SELECT concat_ws('/', r.fid, t.fid, branch) AS sid, r.fid AS road, r.osm_id, r.sub, r.name, branch,
           t.osm_id AS trigger_id, t.sub AS trigger_sub, trigger_type, lo, hi,
           e.x + e.dx * (lo - e.m) / greatest(e.len, 1e-30) AS x, e.dx * (hi - lo) / greatest(e.len, 1e-30) AS dx,
           e.y + e.dy * (lo - e.m) / greatest(e.len, 1e-30) AS y, e.dy * (hi - lo) / greatest(e.len, 1e-30) AS dy
    FROM spans s
    JOIN roads r ON r.fid = s.a
    JOIN triggers t ON t.fid = s.b AND t.radius_m = s.reach
    JOIN edges e ON e.fid = s.a AND e.edge_no = s.edge_no
    WHERE branch <= 4 OR r.highway = 'primary'
),
segments AS (
    SELECT sid, road, osm_id, sub, name, branch, trigger_id, trigger_sub, trigger_type,
           min(least(x, x + dx)) AS xmin, min(least(y, y + dy)) AS ymin,
           max(greatest(x, x + dx)) AS xmax, max(greatest(y, y + dy)) AS ymax
    FROM segment_spans GROUP BY ALL
)
