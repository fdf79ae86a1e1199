"""Coordinate transformations between longitude/latitude, Web Mercator and UTM zone 32N.

UTM uses the Krueger series as given by Karney, "Transverse Mercator with an accuracy of a few nanometers" (2011).
Five terms are accurate to well under a micrometre. ETRS89 and WGS84 are treated as the same datum.

Geometries are reprojected in Arrow batches. Spark interprets lambdas over nested arrays vertex by vertex, which takes
about four times as long for these formulas.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, lit, struct, when

from calmroads.functions.shapes import LONLAT_BBOX_COLUMNS, with_bbox
from calmroads.functions.sql import (
    with_column_no_pushdown,
    with_derived_columns,
    double,
)
from calmroads.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

LONLAT_SRID = 4326
WEB_MERCATOR_SRID = 3857
METRIC_SRID = 25832

# The GRS80 ellipsoid and the parameters of UTM zone 32N.
EARTH_RADIUS_M = 6378137.0
FLATTENING = 1 / 298.257222101
CENTRAL_MERIDIAN = 9.0
SCALE_FACTOR = 0.9996
FALSE_EASTING_M = 500000.0

_N = FLATTENING / (2 - FLATTENING)
_ECCENTRICITY = math.sqrt(FLATTENING * (2 - FLATTENING))
_GRID_RADIUS_M = SCALE_FACTOR * EARTH_RADIUS_M / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)

# Row k holds the coefficient of sin(2k * angle), as a polynomial in the third flattening starting at the first power.
_SPHERE_TO_GRID = (
    (1 / 2, -2 / 3, 5 / 16, 41 / 180, -127 / 288),
    (0, 13 / 48, -3 / 5, 557 / 1440, 281 / 630),
    (0, 0, 61 / 240, -103 / 140, 15061 / 26880),
    (0, 0, 0, 49561 / 161280, -179 / 168),
    (0, 0, 0, 0, 34729 / 80640),
)
_GRID_TO_SPHERE = (
    (1 / 2, -2 / 3, 37 / 96, -1 / 360, -81 / 512),
    (0, 1 / 48, 1 / 15, -437 / 1440, 46 / 105),
    (0, 0, 17 / 480, -37 / 840, -209 / 4480),
    (0, 0, 0, 4397 / 161280, -11 / 504),
    (0, 0, 0, 0, 4583 / 161280),
)
_CONFORMAL_TO_GEODETIC = (
    (2, -2 / 3, -2, 116 / 45, 26 / 45),
    (0, 7 / 3, -8 / 5, -227 / 45, 2704 / 315),
    (0, 0, 56 / 15, -136 / 35, -1262 / 105),
    (0, 0, 0, 4279 / 630, -332 / 35),
    (0, 0, 0, 0, 4174 / 315),
)

Coordinates = tuple[np.ndarray, np.ndarray]


def _sum_sine_series(
    terms: tuple[tuple[float, ...], ...], angle: np.ndarray
) -> np.ndarray:
    """Sum a sine series of a real or complex angle using Clenshaw's recurrence."""
    twice_cosine = 2 * np.cos(2 * angle)
    total, previous = 0.0, 0.0
    for term in reversed(terms):
        coefficient = sum(weight * _N**power for power, weight in enumerate(term, 1))
        total, previous = coefficient + twice_cosine * total - previous, total
    return total * np.sin(2 * angle)


def _to_radians(x: np.ndarray, y: np.ndarray, srid: int) -> Coordinates:
    if srid == LONLAT_SRID:
        return np.radians(x), np.radians(y)
    if srid == WEB_MERCATOR_SRID:
        return x / EARTH_RADIUS_M, np.arctan(np.sinh(y / EARTH_RADIUS_M))
    grid = (y + 1j * (x - FALSE_EASTING_M)) / _GRID_RADIUS_M
    sphere = grid - _sum_sine_series(_GRID_TO_SPHERE, grid)
    conformal_lat = np.arcsin(np.sin(sphere.real) / np.cosh(sphere.imag))
    lon = math.radians(CENTRAL_MERIDIAN) + np.arctan2(
        np.sinh(sphere.imag), np.cos(sphere.real)
    )
    return lon, conformal_lat + _sum_sine_series(_CONFORMAL_TO_GEODETIC, conformal_lat)


def _from_radians(lon: np.ndarray, lat: np.ndarray, srid: int) -> Coordinates:
    if srid == LONLAT_SRID:
        return np.degrees(lon), np.degrees(lat)
    mercator_y = np.arcsinh(np.tan(lat))
    if srid == WEB_MERCATOR_SRID:
        return EARTH_RADIUS_M * lon, EARTH_RADIUS_M * mercator_y
    isometric_lat = mercator_y - _ECCENTRICITY * np.arctanh(_ECCENTRICITY * np.sin(lat))
    delta_lon = lon - math.radians(CENTRAL_MERIDIAN)
    sphere = np.arctan2(np.sinh(isometric_lat), np.cos(delta_lon)) + 1j * np.arctanh(
        np.sin(delta_lon) / np.cosh(isometric_lat)
    )
    grid = _GRID_RADIUS_M * (sphere + _sum_sine_series(_SPHERE_TO_GRID, sphere))
    return FALSE_EASTING_M + grid.imag, grid.real


def transform_coordinates(
    x: np.ndarray, y: np.ndarray, source_srid: int, target_srid: int
) -> Coordinates:
    """Transform coordinate arrays from one EPSG code to another."""
    if not {source_srid, target_srid} <= {LONLAT_SRID, WEB_MERCATOR_SRID, METRIC_SRID}:
        raise ValueError(f"no conversion from EPSG:{source_srid} to EPSG:{target_srid}")
    if not (np.isfinite(x).all() and np.isfinite(y).all()):
        raise ValueError("a coordinate is null or not a finite number")
    return _from_radians(*_to_radians(x, y, source_srid), target_srid)


def _transform_vertices(
    vertices: pa.StructArray, source_srid: int, target_srid: int
) -> pa.StructArray:
    x, y = (vertices.field(axis).to_numpy(zero_copy_only=False) for axis in "xy")
    return pa.StructArray.from_arrays(
        transform_coordinates(x, y, source_srid, target_srid), ["x", "y"]
    )


def reproject(
    df: DataFrame, source_srid: int, target_srid: int, into: str = "geom"
) -> DataFrame:
    """Reproject ``geom`` and store it in the column ``into``, by default replacing it. A null geometry stays null."""
    if source_srid == target_srid:
        return df.withColumn(into, col("geom"))

    @arrow_udf("array<array<struct<x:double,y:double>>>")
    def reproject_parts(parts: pa.Array) -> pa.Array:
        vertices = _transform_vertices(parts.values.values, source_srid, target_srid)
        return pa.ListArray.from_arrays(
            parts.offsets, pa.ListArray.from_arrays(parts.values.offsets, vertices)
        )

    reprojected_geom = struct(
        "geom.kind",
        lit(target_srid).alias("srid"),
        reproject_parts("geom.parts").alias("parts"),
    )
    return with_column_no_pushdown(
        df, into, when(expr("geom IS NOT NULL"), reprojected_geom)
    )


def reproject_points(
    df: DataFrame,
    point_expr: str,
    source_srid: int,
    target_srid: int,
    x: str = "x",
    y: str = "y",
) -> DataFrame:
    """Reproject ``point_expr``, an expression of type ``struct<x, y>``, and add its coordinates as two columns."""

    @arrow_udf("struct<x:double,y:double>")
    def reproject_vertices(vertices: pa.Array) -> pa.Array:
        return _transform_vertices(vertices, source_srid, target_srid)

    reprojected_df = with_column_no_pushdown(
        df, "converted", reproject_vertices(expr(point_expr))
    )
    return reprojected_df.selectExpr(
        *df.columns, f"converted.x AS {x}", f"converted.y AS {y}"
    )


def mercator_position(lon: str, lat: str) -> tuple[str, str]:
    """Return SQL for the Web Mercator ``x`` and ``y`` of flat longitude and latitude columns, without a Python UDF."""
    radius = double(EARTH_RADIUS_M)
    return f"{radius} * radians({lon})", f"{radius} * asinh(tan(radians({lat})))"


def lonlat_position(x: str, y: str) -> tuple[str, str]:
    """Return SQL for the longitude and latitude of flat Web Mercator columns."""
    radius = double(EARTH_RADIUS_M)
    return f"degrees({x} / {radius})", f"degrees(atan(sinh({y} / {radius})))"


def to_metric(df: DataFrame, source_srid: int = WEB_MERCATOR_SRID) -> DataFrame:
    """Reproject a layer to the metric CRS, which all distance calculations require."""
    return reproject(df, source_srid, METRIC_SRID)


def with_metric_geometry(df: DataFrame) -> DataFrame:
    """Add a ``metric`` column to a Web Mercator layer, holding its geometry in the metric CRS."""
    return reproject(df, WEB_MERCATOR_SRID, METRIC_SRID, into="metric")


def to_web_mercator(df: DataFrame, source_srid: int = METRIC_SRID) -> DataFrame:
    """Reproject a layer to Web Mercator, the storage CRS."""
    return reproject(df, source_srid, WEB_MERCATOR_SRID)


def to_lonlat(df: DataFrame, source_srid: int = WEB_MERCATOR_SRID) -> DataFrame:
    """Reproject a layer to longitude/latitude, the export CRS."""
    return reproject(df, source_srid, LONLAT_SRID)


def with_lonlat_bbox(df: DataFrame, source_srid: int) -> DataFrame:
    """Add the bounding box in degrees as ``west, south, east, north``. The input must have bounding box columns."""
    if source_srid == WEB_MERCATOR_SRID:
        bounds = (*lonlat_position("xmin", "ymin"), *lonlat_position("xmax", "ymax"))
        return with_derived_columns(
            df.drop(*LONLAT_BBOX_COLUMNS), **dict(zip(LONLAT_BBOX_COLUMNS, bounds))
        )
    return with_bbox(
        reproject(df, source_srid, LONLAT_SRID, into="degrees"),
        "degrees",
        LONLAT_BBOX_COLUMNS,
    ).drop("degrees")
