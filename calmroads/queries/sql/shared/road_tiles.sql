-- Each road in each map tile that its box meets.
tile_columns AS (
    SELECT *, unnest(generate_series(floor((west + 180) / 360 * 2 ^ zoom)::INT,
                                     floor((east + 180) / 360 * 2 ^ zoom)::INT))::INT AS tile_x
    FROM (SELECT *, unnest([12, 13, 14, 15]) AS zoom FROM roads)
),
road_tiles AS (
    SELECT *, unnest(generate_series(floor((1 - mymax / 6378137 / pi()) / 2 * 2 ^ zoom)::INT,
                                     floor((1 - mymin / 6378137 / pi()) / 2 * 2 ^ zoom)::INT))::INT AS tile_y
    FROM tile_columns
)
