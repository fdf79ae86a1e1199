-- The stretches of each first shape of `close_shapes` within reach of the second, in metres along the first.
directed_pairs AS (
    SELECT *, if(len > 0, dx / len, 1) AS ux, if(len > 0, dy / len, 0) AS uy,
           ux * qy - uy * qx AS side1, ux * (qy + ey) - uy * (qx + ex) AS side2,
           ux * qx + uy * qy AS foot1, ux * (qx + ex) + uy * (qy + ey) AS foot2,
           coalesce(nullif(ux * ex + uy * ey, 0), 1e-30) AS along,
           coalesce(nullif(ux * ey - uy * ex, 0), 1e-30) AS across
    FROM edge_pairs
),
border_crossings AS (
    SELECT a, b, reach, edge_no, m, len, list_sort(list(foot1 + (foot2 - foot1) * side1 / (side1 - side2))) AS cuts
    FROM directed_pairs WHERE is_area AND (side1 > 0) != (side2 > 0) GROUP BY ALL
),
unclamped_spans AS (
    SELECT a, b, reach, edge_no, m, len, foot - sqrt(reach ^ 2 - side ^ 2) AS lo, 2 * foot - lo AS hi
    FROM (SELECT *, unnest([foot1, foot2]) AS foot, unnest([side1, side2]) AS side FROM directed_pairs)
    WHERE abs(side) <= reach
    UNION ALL
    SELECT a, b, reach, edge_no, m, len,
           greatest(least(s1, s2), least(s3, s4)), least(greatest(s1, s2), greatest(s3, s4))
    FROM (SELECT *, (qx * ex + qy * ey) / along AS s1, (qx * ex + qy * ey + other_len ^ 2) / along AS s2,
                 (qx * ey - qy * ex - reach * other_len) / across AS s3,
                 (qx * ey - qy * ex + reach * other_len) / across AS s4
          FROM directed_pairs WHERE other_len > 0)
    UNION ALL
    SELECT a, b, reach, edge_no, m, len, unnest(cuts[1:-1:2]), unnest(cuts[2:-1:2]) FROM border_crossings
),
spans AS MATERIALIZED (
    SELECT a, b, reach, edge_no, m + greatest(lo, 0) AS lo, m + least(hi, len) AS hi
    FROM unclamped_spans u WHERE u.lo <= u.hi AND u.lo <= len AND u.hi >= 0
)
