-- The pairs of shapes from `a_edges` and `b_edges` whose boxes are within the `reach` that `b_edges` carries.
close_shapes AS (
    SELECT a.fid AS a, b.fid AS b, reach
    FROM (SELECT fid, min(least(x, x + dx)) AS w, max(greatest(x, x + dx)) AS e,
                 min(least(y, y + dy)) AS s, max(greatest(y, y + dy)) AS n FROM a_edges GROUP BY fid) a
    JOIN (SELECT fid, reach, min(least(x, x + dx)) - reach AS w, max(greatest(x, x + dx)) + reach AS e,
                 min(least(y, y + dy)) - reach AS s, max(greatest(y, y + dy)) + reach AS n
          FROM b_edges GROUP BY fid, reach) b
      ON a.w <= b.e AND b.w <= a.e AND a.s <= b.n AND b.s <= a.n
),
-- All their pairs of edges, with the start of the first as origin.
edge_pairs AS NOT MATERIALIZED (
    SELECT c.*, p.edge_no, p.m, p.len, p.dx, p.dy, q.is_area, q.x - p.x AS qx, q.y - p.y AS qy,
           q.dx AS ex, q.dy AS ey, q.len AS other_len
    FROM close_shapes c JOIN a_edges p ON p.fid = c.a JOIN b_edges q ON q.fid = c.b AND q.reach = c.reach
)
