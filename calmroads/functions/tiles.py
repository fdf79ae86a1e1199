"""Tile indexing for the standard Web Mercator (XYZ) map tiles."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from calmroads.functions.planar import EPSILON_M
from calmroads.functions.projection import EARTH_RADIUS_M
from calmroads.functions.sql import with_derived_columns, double

TILE_COLUMNS = ("zoom", "tile_x", "tile_y")
ZOOM_LEVELS = (12, 13, 14, 15)

_WORLD_WIDTH_M = 2 * math.pi * EARTH_RADIUS_M


def _tile_index(coordinate: str) -> str:
    """Return SQL for the tile index. Tiles include their west and north edges, allowing for reprojection error."""
    return f"CAST(floor((({coordinate} + {double(EPSILON_M)}) / {double(_WORLD_WIDTH_M)} + 0.5D) * pow(2, zoom)) AS int)"


def explode_to_tiles(
    bbox_df: DataFrame, zooms: Sequence[int] = ZOOM_LEVELS
) -> DataFrame:
    """Explode each row into one row per ``zoom, tile_x, tile_y`` that its Web Mercator bounding box intersects."""
    zoom_df = with_derived_columns(
        bbox_df, zoom=f"explode(array({', '.join(map(str, zooms))}))"
    )
    tile_x_df = with_derived_columns(
        zoom_df,
        tile_x=f"explode(sequence({_tile_index('xmin')}, {_tile_index('xmax')}))",
    )
    return with_derived_columns(
        tile_x_df,
        tile_y=f"explode(sequence({_tile_index('-ymax')}, {_tile_index('-ymin')}))",
    )
