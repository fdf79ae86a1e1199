-- The vertices, edges and measures of `features` in UTM zone 32N. mx and my are the Web Mercator coordinates.
vertex_lists AS (SELECT fid, layer, generate_subscripts(parts, 1) - 1 AS part_no, unnest(parts) AS part FROM features),
stored_vertices AS (
    SELECT fid, layer, part_no, generate_subscripts(part, 1) - 1 AS vertex_no, unnest(part) AS v FROM vertex_lists
),
conformal AS (
    SELECT *, v.x / 6378137 AS lam, 2 * atan(exp(v.y / 6378137)) - pi() / 2 AS phi,
           1 / (2 * 298.257222101::DOUBLE - 1) AS n, 2 * sqrt(n) / (1 + n) AS e,
           sinh(atanh(sin(phi)) - e * atanh(e * sin(phi))) AS t,
           atan2(t, cos(lam - radians(9))) AS xi, atanh(sin(lam - radians(9)) / sqrt(1 + t * t)) AS eta,
           0.9996 * 6378137 / (1 + n) * (1 + n ^ 2 / 4 + n ^ 4 / 64) AS radius,
           n / 2 - 2 * n ^ 2 / 3 + 5 * n ^ 3 / 16 + 41 * n ^ 4 / 180 AS a1,
           13 * n ^ 2 / 48 - 3 * n ^ 3 / 5 + 557 * n ^ 4 / 1440 AS a2,
           61 * n ^ 3 / 240 - 103 * n ^ 4 / 140 AS a3, 49561 * n ^ 4 / 161280 AS a4
    FROM stored_vertices
),
vertices AS MATERIALIZED (
    SELECT fid, layer, part_no::INT AS part_no, vertex_no::INT AS vertex_no, v.x AS mx, v.y AS my,
           degrees(lam) AS lon, degrees(phi) AS lat,
           500000 + radius * (eta + a1 * cos(2 * xi) * sinh(2 * eta) + a2 * cos(4 * xi) * sinh(4 * eta)
                                  + a3 * cos(6 * xi) * sinh(6 * eta) + a4 * cos(8 * xi) * sinh(8 * eta)) AS x,
           radius * (xi + a1 * sin(2 * xi) * cosh(2 * eta) + a2 * sin(4 * xi) * cosh(4 * eta)
                        + a3 * sin(6 * xi) * cosh(6 * eta) + a4 * sin(8 * xi) * cosh(8 * eta)) AS y
    FROM conformal
),
edges AS MATERIALIZED (
    SELECT p.fid, p.layer = 'polygon' AS is_area, p.part_no * 1000000::BIGINT + p.vertex_no AS edge_no,
           p.x, p.y, q.x - p.x AS dx, q.y - p.y AS dy, sqrt(dx * dx + dy * dy) AS len,
           sum(len) OVER (PARTITION BY p.fid ORDER BY edge_no) - len AS m,
           p.mx, p.my, q.mx - p.mx AS mdx, q.my - p.my AS mdy
    FROM vertices p
    JOIN vertices q ON q.fid = p.fid AND q.part_no = p.part_no AND q.vertex_no = p.vertex_no + (p.layer != 'point')::INT
),
measured AS MATERIALIZED (
    SELECT * REPLACE (coalesce(n_vertices, 0)::INT AS n_vertices)
    FROM features
    LEFT JOIN (SELECT fid, sum(len) AS length_m FROM edges GROUP BY fid) USING (fid)
    LEFT JOIN (
        SELECT fid, count(*) AS n_vertices, min(x) AS xmin, min(y) AS ymin, max(x) AS xmax, max(y) AS ymax,
               min(mx) AS mxmin, min(my) AS mymin, max(mx) AS mxmax, max(my) AS mymax,
               min(lon) AS west, min(lat) AS south, max(lon) AS east, max(lat) AS north
        FROM vertices GROUP BY fid
    ) USING (fid)
)
