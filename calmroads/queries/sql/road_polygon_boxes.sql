WITH $stored_features, $metric, $roads
SELECT r.osm_id, r.sub, p.osm_id AS polygon_id, p.sub AS polygon_sub,
       r.mxmin >= p.mxmin AND r.mxmax <= p.mxmax AND r.mymin >= p.mymin AND r.mymax <= p.mymax AS road_box_inside,
       least(r.mxmax, p.mxmax) - greatest(r.mxmin, p.mxmin) AS overlap_width,
       least(r.mymax, p.mymax) - greatest(r.mymin, p.mymin) AS overlap_height
FROM roads r JOIN measured p ON r.mxmin <= p.mxmax AND p.mxmin <= r.mxmax AND r.mymin <= p.mymax AND p.mymin <= r.mymax
WHERE p.layer = 'polygon'
