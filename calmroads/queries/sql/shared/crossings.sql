-- The ordered pairs of `chosen` edges that cross at a point interior to both, in the stored coordinates.
boxed_edges AS (
    SELECT *, least(mx, mx + mdx) AS w, greatest(mx, mx + mdx) AS e,
           least(my, my + mdy) AS s, greatest(my, my + mdy) AS n
    FROM chosen
),
crossings AS (
    SELECT p.fid AS a, q.fid AS b
    FROM boxed_edges p
    JOIN boxed_edges q ON p.family = q.family AND p.w <= q.e AND q.w <= p.e AND p.s <= q.n AND q.s <= p.n
    WHERE sign(p.mdx * (q.my - p.my) - p.mdy * (q.mx - p.mx))
        * sign(p.mdx * (q.my + q.mdy - p.my) - p.mdy * (q.mx + q.mdx - p.mx)) < 0
      AND sign(q.mdx * (p.my - q.my) - q.mdy * (p.mx - q.mx))
        * sign(q.mdx * (p.my + p.mdy - q.my) - q.mdy * (p.mx + p.mdx - q.mx)) < 0
)
