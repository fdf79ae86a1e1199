-- The edges of the eligible roads, and those of the triggers with their radius.
a_edges AS (SELECT * FROM edges SEMI JOIN roads USING (fid)),
b_edges AS (SELECT DISTINCT edges.*, radius_m AS reach FROM edges JOIN triggers USING (fid))
