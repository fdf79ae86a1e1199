"""Map viewer queries: styling, layer extent, label placement, click lookup and viewport search."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from calmroads.functions.projection import (
    LONLAT_SRID,
    METRIC_SRID,
    reproject_points,
    to_lonlat,
)
from calmroads.functions.shapes import (
    BBOX_COLUMNS,
    LONLAT_BBOX_COLUMNS,
    bbox_within,
    make_vertex,
    with_bbox,
)
from calmroads.functions.sql import with_derived_columns, text
from calmroads.operators.boxes import OTHER_PREFIX, box_join
from calmroads.operators.keys import FEATURE_KEY
from calmroads.operators.lookup import bbox_filter_expr
from calmroads.operators.nearest import find_nearest_line
from calmroads.operators.pieces import to_measured_pieces, trim_pieces
from calmroads.rules import GAP_FILL, NOISE, RESIDENTIAL, SOCIAL
from calmroads.sources.storage import StoredTable

# Map colour and legend text for each justification.
STYLES = {
    RESIDENTIAL: ("#00BFFF", "Residential (automatic candidate)"),
    SOCIAL: (
        "#9400D3",
        "Social facilities (school / kindergarten / hospital / playground / crossing)",
    ),
    NOISE: ("#FF8C00", "Noise protection (residential buildings)"),
    GAP_FILL: ("#DC143C", "Gap filling (distance < 500 m)"),
}
FALLBACK_COLOUR = "#000000"
DEFAULT_ROAD_NAME = "Unnamed road"
DEFAULT_REASON = "unknown"
STYLE_COLUMNS = ("display_name", "reason", "colour", "category")

CLICK_RADIUS_M = 20.0
# Clicks outside the valid area of the metric projection are flagged as unusable rather than corrected.
HAS_VALID_COORDINATES = "((lon >= 0 AND lon <= 18 AND lat >= 40 AND lat <= 70) IS TRUE)"

_WINDOW_CELL_DEGREES = 0.01


def add_style_columns(zones: DataFrame) -> DataFrame:
    """Add ``display_name``, ``reason``, ``colour`` and ``category``."""

    def style_lookup_expr(field_index: int, default_expr: str) -> str:
        cases = " ".join(
            f"WHEN {text(reason)} THEN {text(style[field_index])}"
            for reason, style in STYLES.items()
        )
        return f"CASE reason {cases} ELSE {default_expr} END"

    return with_derived_columns(
        zones,
        display_name=f"coalesce(nullif(name, ''), {text(DEFAULT_ROAD_NAME)})",
        reason=f"coalesce(nullif(justification, ''), {text(DEFAULT_REASON)})",
        colour=style_lookup_expr(0, text(FALLBACK_COLOUR)),
        category=style_lookup_expr(1, "reason"),
    )


def compute_layer_extent(layer: DataFrame, srid: int) -> DataFrame:
    """Return the layer extent as one ``west, south, east, north`` row in degrees, or no rows if it has no vertices."""
    extent_exprs = (
        f"{column[1:]}({column}) AS {side}"
        for column, side in zip(BBOX_COLUMNS, LONLAT_BBOX_COLUMNS)
    )
    return (
        with_bbox(to_lonlat(layer.select("geom"), srid))
        .selectExpr(*extent_exprs)
        .filter("west IS NOT NULL")
    )


def compute_label_points(roads: DataFrame) -> DataFrame:
    """Return the ``easting`` and ``northing`` of each road's midpoint. Roads must be in metric coordinates."""
    pieces = with_derived_columns(
        to_measured_pieces(roads, FEATURE_KEY), from_m="line_m / 2", to_m="from_m"
    )
    midpoints = trim_pieces(
        pieces.filter("(m1 < from_m AND from_m <= m2) OR line_m = 0"), FEATURE_KEY
    )
    return midpoints.selectExpr(*FEATURE_KEY, "x1 AS easting", "y1 AS northing")


def deduplicate_clicks(clicks: DataFrame) -> DataFrame:
    """Deduplicate clicks by ``probe_id`` and flag those with valid coordinates as ``usable``."""
    return with_derived_columns(
        clicks.dropDuplicates(["probe_id"]), usable=HAS_VALID_COORDINATES
    )


def project_clicks(clicks: DataFrame) -> DataFrame:
    """Reproject usable clicks to metric coordinates, returning ``probe_id``, ``x`` and ``y``."""
    return reproject_points(
        clicks.filter("usable"), make_vertex("lon", "lat"), LONLAT_SRID, METRIC_SRID
    ).select("probe_id", "x", "y")


def identify_clicked_lines(
    clicks: DataFrame, pieces: DataFrame, radius_m: float = CLICK_RADIUS_M
) -> DataFrame:
    """Left-join each click to its nearest line, adding ``distance_m`` and ``n_within``, the count of lines in range."""
    matches = find_nearest_line(project_clicks(clicks), ["probe_id"], pieces, radius_m)
    return clicks.join(matches, "probe_id", "left").fillna(0, ["n_within"])


def search_windows(
    table: StoredTable, viewports: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Join each viewport to the features of a stored layer whose lon/lat bounding box intersects it.

    Only the parts of the table that overlap the viewports are read. ``contained`` is true if the bounding box lies
    entirely inside the viewport.
    """
    if not table.srid:
        raise ValueError(f"{table.folder.path} is not stored as a layer")
    valid_viewports = viewports.filter(
        "west <= east AND south <= north AND NOT isnan(east) AND NOT isnan(north)"
    )
    clamped_bounds = (
        f"least(greatest({side}, -360D), 360D) AS {name}"
        for side, name in zip(LONLAT_BBOX_COLUMNS, BBOX_COLUMNS)
    )
    viewport_boxes = valid_viewports.selectExpr("view_id", *clamped_bounds)
    features = table.read().filter(
        bbox_filter_expr(viewport_boxes, _WINDOW_CELL_DEGREES, LONLAT_BBOX_COLUMNS)
    )
    pairs = box_join(
        features.select(*columns, *LONLAT_BBOX_COLUMNS).toDF(*columns, *BBOX_COLUMNS),
        viewport_boxes.dropDuplicates(["view_id"]).toDF(
            "view_id", *(OTHER_PREFIX + side for side in BBOX_COLUMNS)
        ),
        _WINDOW_CELL_DEGREES,
    )
    return pairs.selectExpr(
        "view_id", *columns, f"{bbox_within(OTHER_PREFIX)} AS contained"
    )
