WITH $stored_features, $metric
SELECT layer, osm_id, sub, part_no, vertex_no, lon, lat FROM vertices JOIN features USING (fid, layer)
