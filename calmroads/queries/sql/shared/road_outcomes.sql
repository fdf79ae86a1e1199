-- What the diffs do to each road of either state.
road_outcomes AS (
    SELECT osm_id,
           CASE WHEN old.fid IS NULL THEN 'inserted' WHEN new.fid IS NULL THEN 'removed'
                WHEN (old.highway, old.name, old.shape) IS DISTINCT FROM (new.highway, new.name, new.shape)
                THEN 'updated' ELSE 'unchanged' END AS outcome,
           new.highway, new.name, new.n_vertices, new.length_m
    FROM (FROM roads WHERE sub = 0) old FULL JOIN (FROM roads WHERE sub = 1) new USING (osm_id)
)
