"""Row-level expressions, mostly Spark SQL strings, for tags, geometries, projections, tiles and export encodings."""
