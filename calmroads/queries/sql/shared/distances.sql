-- The least distance of each of the `close_shapes`, if within reach. The second shape includes its interior.
distances AS MATERIALIZED (
    SELECT a, b, if(min(apart) < 1e-6, 0, min(apart)) AS distance_m
    FROM (
        SELECT a, b, reach,
               CASE WHEN count_if(is_area AND (qy > 0) != (qy + ey > 0) AND qx - qy * ex / ey > 0) % 2 = 1 THEN 0
                    WHEN bool_or((dx * qy - dy * qx) * (dx * (qy + ey) - dy * (qx + ex)) < 0
                                 AND (ey * qx - ex * qy) * (ex * (dy - qy) - ey * (dx - qx)) < 0) THEN 0
                    ELSE sqrt(min(least((qx - t1 * dx) ^ 2 + (qy - t1 * dy) ^ 2,
                                        (qx + ex - t2 * dx) ^ 2 + (qy + ey - t2 * dy) ^ 2,
                                        (qx + u1 * ex) ^ 2 + (qy + u1 * ey) ^ 2,
                                        (qx + u2 * ex - dx) ^ 2 + (qy + u2 * ey - dy) ^ 2))) END AS apart
        FROM (
            SELECT *, greatest(len * len, 1e-30) AS own, greatest(other_len * other_len, 1e-30) AS other,
                   least(1, greatest(0, (qx * dx + qy * dy) / own)) AS t1,
                   least(1, greatest(0, ((qx + ex) * dx + (qy + ey) * dy) / own)) AS t2,
                   least(1, greatest(0, -(qx * ex + qy * ey) / other)) AS u1,
                   least(1, greatest(0, ((dx - qx) * ex + (dy - qy) * ey) / other)) AS u2
            FROM edge_pairs
        )
        GROUP BY a, b, reach, edge_no
    )
    WHERE apart <= reach
    GROUP BY a, b
)
